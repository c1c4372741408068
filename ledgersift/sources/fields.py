"""Split semicolon-delimited records into fields, using the same rules for every source.

A field that starts with a quote runs to its closing quote, and embedded quotes are escaped by
doubling. Any other quote is a literal character. All regex quantifiers are possessive, so matching
runs in linear time without a backtracking stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^;]*+;)*+"{_QUOTED_CONTENT_PATTERN}\z'
)

FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^;\r\n]++|\r(?!\n))*+'
_RECORD_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^;]*+'


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text``, starting at a record boundary, ends inside a quoted field."""
    return text.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(f"({_RECORD_FIELD_PATTERN});")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ";")
    )


def count_fields(record: Column) -> Column:
    """Count the fields that ``split_fields`` would return, without building the array."""
    n_separators = F.octet_length(record) - F.octet_length(
        F.replace(record, F.lit(";"))
    )
    n_matches = F.regexp_count(
        F.concat(record, F.lit(";")), F.lit(f"{_RECORD_FIELD_PATTERN};")
    )
    return F.when(record.contains('"'), n_matches).otherwise(n_separators + 1)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
