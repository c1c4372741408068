"""Whitespace normalisation, encoding repair and keyword classification for string columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.functions.expressions import (
    long_expression,
    quoted,
    sql_list,
    sql_literal,
)

# Unicode whitespace and the four ASCII separator control characters.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1C-\x1F]"

# Lowercase placeholders that source systems use for missing values.
PLACEHOLDERS = ("", "no info", "noinfo", "n/a", "na", "none", "null", "nan", "-", "?")

# Windows-1252 differs from Latin-1 only in the bytes 0x80 to 0x9F.
_CP1252_SYMBOLS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_CP1252_SYMBOLS_AS_LATIN_1 = _CP1252_SYMBOLS.encode("cp1252").decode("latin-1")


def _trim_or_rewrite(text: str, rewrite_sql: str) -> Column:
    """Trim text that needs no other cleaning; otherwise evaluate ``rewrite_sql``.

    Nearly all values contain only printable ASCII, accented letters and single spaces. Checking
    for this fast path costs less than half as much as the full rewrite.
    """
    return long_expression(rf"""
        IF({text} RLIKE r'\A[ -~\xC0-\xFF]*+\z' AND NOT contains({text}, '  '),
           trim({text}), {rewrite_sql})
    """)


def _collapse_whitespace_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, r'{WHITESPACE_PATTERN}+', ' '))"


def _repair_encoding_sql(text: str) -> str:
    """Build SQL to repair mojibake, using Latin-1 because Spark has no Windows-1252 encoder."""
    is_encodable = rf"{text} RLIKE r'\A[\x00-\x7F\xA0-\xFF{_CP1252_SYMBOLS}]*+\z'"
    as_latin_1 = (
        f"translate({text}, {sql_list([_CP1252_SYMBOLS, _CP1252_SYMBOLS_AS_LATIN_1])})"
    )
    as_utf_8 = f"try_validate_utf8(string(encode({as_latin_1}, 'ISO-8859-1')))"
    return f"coalesce(IF({is_encodable}, {as_utf_8}, NULL), {text})"


def tidy(column: str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    text = quoted(column)
    return _trim_or_rewrite(text, _collapse_whitespace_sql(text))


def tidy_and_repair(column: str) -> Column:
    """Normalise whitespace, then repair one layer of mojibake (UTF-8 decoded as Windows-1252).

    To avoid corrupting valid text, a value is only repaired if it can be encoded as Windows-1252
    and the resulting bytes are valid UTF-8.
    """
    text = quoted(column)
    return _trim_or_rewrite(text, _repair_encoding_sql(_collapse_whitespace_sql(text)))


def is_blank(column: str) -> Column:
    """Return whether the value is null, empty or only whitespace."""
    return F.expr(
        rf"coalesce({quoted(column)} RLIKE r'\A{WHITESPACE_PATTERN}*+\z', true)"
    )


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def null_if_placeholder(column: str, extra_tokens: Iterable[str] = ()) -> Column:
    """Replace values listed in ``PLACEHOLDERS`` or ``extra_tokens`` with null, ignoring case."""
    text = quoted(column)
    tokens = [*PLACEHOLDERS, *map(str.lower, extra_tokens)]
    return F.expr(f"IF(lower({text}) IN ({sql_list(tokens)}), NULL, {text})")


def first_matching_rule(
    column: str, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the name of the first rule with a keyword contained in the text, or ``default``."""
    matches = [
        f"IF(contains({quoted(column)}, {sql_literal(keyword)}), {sql_literal(name)}, NULL)"
        for name, keywords in rules.items()
        for keyword in keywords
    ]
    return F.expr(f"coalesce({', '.join([*matches, sql_literal(default)])})")
