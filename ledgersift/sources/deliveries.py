"""Parse CSV files from branches, stored one per row as ``file_id``, ``kind`` and ``csv_text``.

Spark's CSV source applies one schema to all files, but here each file has its own header and may
be malformed. Files are instead split into records and fields with regular expressions in the JVM,
without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.text import strip
from ledgersift.operators.reshape import with_columns_no_pushdown
from ledgersift.schema import ACCOUNTS, MOVEMENTS, Layout
from ledgersift.sources.exports import resolve_name_collisions
from ledgersift.sources.fields import (
    FIELD_PATTERN,
    ends_inside_quotes,
    split_fields,
    count_fields,
)
from ledgersift.sources.records import POSITION
from ledgersift.sources.scratch import checkpoint

OK, MALFORMED = "ok", "malformed"
# Deliveries with more distinct unknown column names than this raise an error.
MAX_UNKNOWN_COLUMNS = 10_000

_INSPECTION_COLUMNS = ("header", "records", "missing", "status")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORD_PATTERN = rf"({FIELD_PATTERN}(?:;{FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _missing_columns(header: Column, layout: Layout) -> Column:
    """Return the required columns missing from the header as a comma-separated string.

    Names in ``layout.headers`` must match exactly; all others are case-insensitive.
    """
    lowercase_header = F.transform(header, lambda name: F.lower(name))
    missing = []
    for name in sorted(map(layout.header_of, layout.required), key=str.lower):
        if name in layout.headers:
            is_present = F.array_contains(header, name)
        else:
            is_present = F.array_contains(lowercase_header, name.lower())
        missing.append(F.when(~is_present, name.lower()))
    return F.concat_ws(",", *missing)


def split_records(text: Column) -> Column:
    """Split CSV text into records without line endings. Blank lines become empty records."""
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN))


def with_header_status(files: DataFrame, first_record: Column) -> DataFrame:
    """Add the trimmed ``header``, its ``missing`` columns and the header validation ``status``."""
    header = F.col("header")
    missing = F.when(F.col("kind") == ACCOUNTS.kind, _missing_columns(header, ACCOUNTS))
    status = F.when(header.isNull(), "empty").when(
        F.col("missing") != "", "missing_columns"
    )
    return (
        files.withColumn("header", F.transform(split_fields(first_record), strip))
        .withColumn("missing", missing.otherwise(_missing_columns(header, MOVEMENTS)))
        .withColumn("status", status.otherwise(OK))
    )


def _inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's trimmed ``header``, raw ``records``, ``missing`` columns and ``status``."""
    if set(_INSPECTION_COLUMNS) <= set(files.columns):
        return files
    lines, status = F.col("lines"), F.col("status")
    is_truncated = ends_inside_quotes(F.try_element_at(lines, F.lit(-1)))
    has_extra_fields = F.exists(
        "records", lambda record: count_fields(record) > F.size("header")
    )
    file_status = F.when(status != OK, status).when(
        is_truncated | has_extra_fields, MALFORMED
    )
    files = files.withColumn(
        "lines", F.array_remove(split_records(F.col("csv_text")), "")
    )
    return (
        with_header_status(files, F.get(lines, 0))
        .withColumn("records", F.slice(lines, 2, F.size(lines)))
        .withColumn("status", file_status.otherwise(OK))
    )


def inspect_and_checkpoint(files: DataFrame) -> DataFrame:
    """Split files into records and checkpoint the result to avoid repeated parsing.

    The result can be passed in place of ``files`` to other functions in this module. Only
    rejected files keep their ``csv_text``.
    """
    text = F.when(F.col("status") != OK, F.col("csv_text")).alias("csv_text")
    return checkpoint(
        _inspect_files(files).select("file_id", "kind", text, *_INSPECTION_COLUMNS)
    )


def validate_files(files: DataFrame, keep_text: bool = False) -> DataFrame:
    """Return each file's status: ``empty``, ``missing_columns``, ``malformed`` or ``ok``.

    A file is malformed if it has an unclosed quote or a record with more fields than the header.
    """
    status = F.col("status")
    result_cols = {
        "status": status,
        "missing": F.when(status == "missing_columns", F.col("missing")),
        "n_records": F.when(status == OK, F.size("records").cast("long")),
    }
    text = ["csv_text"] if keep_text else []
    return with_columns_no_pushdown(_inspect_files(files), result_cols).select(
        "file_id", "kind", *result_cols, *text
    )


def _column_name(header: Column, layout: Layout) -> Column:
    name = (
        F.translate(F.lower(header), "/", "_")
        if layout is ACCOUNTS
        else F.lower(header)
    )
    overrides = [
        F.when(header == source, target) for source, target in layout.headers.items()
    ]
    return F.coalesce(*overrides, name)


def scan_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse valid files of the layout's kind into string columns named by the layout.

    ``record_no`` preserves the order within a file. ``extras`` holds the non-empty values of
    unknown columns as (name, value) pairs in header order. If a column name is duplicated, the
    first occurrence is used.
    """
    names = F.col("names")
    known_cols = F.lit(list(layout.columns))

    def index_of(name: Column) -> Column:
        return (F.array_position(names, name) - 1).cast("int")

    def value_at(index: Column) -> Column:
        value = F.get("record", index)
        return F.when(value != "", value)

    records = (
        _inspect_files(files.filter(F.col("kind") == layout.kind))
        .withColumn(
            "names", F.transform("header", lambda name: _column_name(name, layout))
        )
        .withColumn("places", F.transform(known_cols, index_of))
        .withColumn(
            "unknown",
            F.transform(
                F.array_except(names, known_cols),
                lambda name: F.struct(
                    name.alias("name"), index_of(name).alias("place")
                ),
            ),
        )
        .select(
            "file_id",
            "places",
            "unknown",
            F.posexplode(F.when(F.col("status") == OK, F.col("records"))).alias(
                "index", "record"
            ),
        )
        .withColumn("record", split_fields(F.col("record")))
    )
    extras = F.transform(
        "unknown",
        lambda column: F.struct(
            column["name"].alias("name"), value_at(column["place"]).alias("value")
        ),
    )
    return records.select(
        "file_id",
        (F.col("index") + 1).cast("long").alias("record_no"),
        *(
            value_at(F.col("places")[i]).alias(name)
            for i, name in enumerate(layout.columns)
        ),
        F.filter(extras, lambda extra: extra["value"].isNotNull()).alias("extras"),
    )


def extras_as_text(extras: Column) -> Column:
    """Format ``extras`` as ``name=value`` pairs joined by ``|``, or null if there are none."""
    pairs = F.transform(
        extras, lambda extra: F.concat_ws("=", extra["name"], extra["value"])
    )
    return F.when(F.size(extras) > 0, F.array_join(pairs, "|"))


def scan_with_unknown_columns(files: DataFrame, layout: Layout) -> DataFrame:
    """Run ``scan_records`` and add a column for each unknown header name in the valid files.

    Unknown columns are ordered by first appearance and are included even if entirely null.
    """
    headers = _inspect_files(files).filter(
        (F.col("kind") == layout.kind) & (F.col("status") == OK)
    )
    normalized_names = F.transform("header", lambda name: _column_name(name, layout))
    unknown_headers = (
        headers.select("file_id", F.posexplode(normalized_names).alias("place", "name"))
        .filter(~F.col("name").isin(*layout.columns))
        .groupBy("name")
        .agg(F.min(F.struct("file_id", "place")).alias("first"))
        .orderBy("first", "name")
    )
    names = [row.name for row in unknown_headers.take(MAX_UNKNOWN_COLUMNS + 1)]
    if len(names) > MAX_UNKNOWN_COLUMNS:
        raise ValueError(
            f"the {layout.kind} files have over {MAX_UNKNOWN_COLUMNS} unknown columns"
        )

    records = scan_records(files, layout).withColumn(
        "extras", F.map_from_entries("extras")
    )
    known_cols = [name for name in records.columns if name != "extras"]
    aliases = resolve_name_collisions(names, taken=["", POSITION, *known_cols])
    return records.select(*known_cols, *(F.col("extras")[name] for name in names)).toDF(
        *known_cols, *aliases
    )
