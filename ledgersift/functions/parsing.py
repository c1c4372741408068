"""Parse dates and numbers from string columns. Invalid values become null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.functions.expressions import long_expression, quoted

# Date range of nanosecond timestamps. Out-of-range dates, such as the "never" sentinel
# 99991231, would break downstream pandas users and are treated as invalid.
MIN_DATE_YYYYMMDD = 16770922
MAX_DATE_YYYYMMDD = 22620411

_NUMERIC_CHARS_PATTERN = r"\A[-+.eE\d\s]*+\z"


def parse_compact_date(column: str) -> Column:
    """Parse a date from exactly eight digits in YYYYMMDD format.

    Days 1-28 are valid in every month and use an arithmetic fast path; the rest are validated by
    ``try_cast``. Both paths are faster than a date formatter and independent of the session's
    time zone and parser policy.
    """
    text = f"string({quoted(column)})"
    digits = f"try_cast({text} AS int)"
    year = f"{digits} div 10000"
    month = f"{digits} div 100 % 100"
    day = f"{digits} % 100"
    return long_expression(f"""
        CASE
            WHEN {digits} < {MIN_DATE_YYYYMMDD} OR {digits} > {MAX_DATE_YYYYMMDD} OR octet_length({text}) != 8
                THEN NULL
            WHEN {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= 28
                THEN make_date({year}, {month}, {day})
            ELSE try_cast({year} || '-' || {month} || '-' || {day} AS date)
        END
    """)


def parse_number(column: str) -> Column:
    """Parse a finite double from an ASCII decimal with optional sign, point, exponent and padding.

    The cast validates the syntax. A character allowlist rejects the other formats it would
    accept, such as ``NaN``, hexadecimal or the type suffix in ``1d``.
    """
    text = f"string({quoted(column)})"
    number = f"try_cast({text} AS double)"
    is_valid = f"abs({number}) < double('Infinity') AND {text} RLIKE r'{_NUMERIC_CHARS_PATTERN}'"
    # Adding zero normalises -0.0 to 0.0.
    return F.expr(f"IF({is_valid}, {number} + 0D, NULL)")
