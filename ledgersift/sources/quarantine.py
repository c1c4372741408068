"""Record-level CSV ingestion that quarantines malformed records without failing the rest.

Every data record of a readable file is either loaded or quarantined with its position and raw
text. Files missing a header or a required column are rejected entirely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators.lookup import lookup_join
from ledgersift.operators.ordered import running_totals
from ledgersift.operators.reshape import union_all
from ledgersift.schema import ACCOUNTS, MOVEMENTS
from ledgersift.sources import deliveries
from ledgersift.sources.exports import (
    ACCOUNTS_EXPORT,
    MOVEMENTS_EXPORT,
    detect_line_ending,
)
from ledgersift.sources.fields import ends_inside_quotes, split_fields, count_fields
from ledgersift.sources.records import (
    POSITION,
    MalformedExportError,
    read_records,
    steady_splits,
)
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import small_table, write_table


def load_deliveries(
    files: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load a DataFrame of delivered files, then write and return the ``quarantine`` table.

    Also writes the valid ``records`` with their header and fields, and a ``files`` report with each
    file's status and its read, loaded and quarantined record counts. If ``strict``, a malformed
    record raises ``MalformedExportError`` and no output is written.
    """
    files = files.select("file_id", "kind", "csv_text")
    files = checkpoint(files.withColumn("file", F.monotonically_increasing_id()))
    lines = deliveries.split_records(F.col("csv_text"))
    record = F.col("record")
    header_index = (
        F.array_position(F.transform("lines", lambda line: line != ""), True) - 1
    )
    records = (
        files.withColumn("lines", lines)
        .withColumn("first", header_index)
        .select("file", "first", F.posexplode("lines").alias("position", "record"))
        .withColumn("is_header", F.col("position") == F.col("first"))
        .withColumn("is_unclosed", record.contains('"') & ends_inside_quotes(record))
    )
    return _load_and_quarantine(
        files.drop("csv_text"), checkpoint(records), output_dir, strict
    )


def load_exports(
    spark: SparkSession, raw_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Like ``load_deliveries``, but for the two exports in ``raw_dir``, which may be any size.

    The file path is used as ``file_id``. Here the raw text of a record with an unclosed quote
    excludes the file's final line ending.
    """
    files, record_dfs = [], []
    with steady_splits(spark):
        for name, layout in (
            (ACCOUNTS_EXPORT, ACCOUNTS),
            (MOVEMENTS_EXPORT, MOVEMENTS),
        ):
            path = f"{raw_dir}/{name}"
            files += [(uri, layout.kind) for uri in spark.read.text(path).inputFiles()]
            records = read_records(
                spark, path, detect_line_ending(spark, path), keep_unclosed=True
            )
            record_dfs.append(checkpoint(records))
    # Normalize the join key: inputFiles() and the scan format an empty URI authority differently.
    file_key = "regexp_replace({}, ':/+', ':/') AS file".format
    position = f"struct({POSITION}.start, {POSITION}.row) AS position"
    return _load_and_quarantine(
        small_table(spark, files, "file_id string, kind string").selectExpr(
            "*", file_key("file_id")
        ),
        union_all(record_dfs).selectExpr("*", file_key(f"{POSITION}.file"), position),
        output_dir,
        strict,
    )


def _load_and_quarantine(
    files: DataFrame, records: DataFrame, output_dir: str, strict: bool
) -> DataFrame:
    """Load or quarantine each file's checkpointed ``records``, which include blank lines."""
    record = F.col("record")
    reason = F.col("reason")
    is_unclosed = F.col("is_unclosed")
    file_headers = files.join(
        records.filter("is_header").select("file", "record"), "file", "left"
    )
    files = checkpoint(
        deliveries.with_header_status(file_headers, record).drop("record")
    )
    is_data = ~F.col("is_header") & (record != "")
    quarantine_reason = F.when(is_unclosed, "unclosed_quote").when(
        count_fields(record) > F.size("header"), "too_many_fields"
    )
    readable = lookup_join(
        records, files.filter(F.col("status") == deliveries.OK), ["file"], "inner"
    )
    validated = readable.withColumns(
        {"reason": quarantine_reason, "n_records": is_data.cast("long")}
    )

    counts = validated.groupBy("file").agg(
        F.count_if(is_data | is_unclosed).alias("n_read"),
        F.count_if(is_data & reason.isNull()).alias("n_loaded"),
        F.count(reason).alias("n_quarantined"),
    )
    counts = checkpoint(counts)
    bad_file_records = lookup_join(
        validated, counts.filter("n_quarantined > 0").select("file"), ["file"], "semi"
    )
    projected = bad_file_records.select(
        *("file", "position", "file_id", "kind", "reason", "n_records"),
        (F.regexp_count(record, F.lit("\n")) + 1).alias("n_lines"),
        F.when(reason.isNotNull(), record).alias("raw_text"),
    )
    numbered = running_totals(
        projected, ["file"], ["position"], ["n_records", "n_lines"]
    )
    malformed = numbered.filter(reason.isNotNull()).select(
        "file_id",
        F.col("cum_n_records").alias("record_no"),
        "kind",
        F.expr("cum_n_lines - n_lines + 1 AS line_no"),
        "reason",
        F.when(reason == "too_many_fields", count_fields(F.col("raw_text"))).alias(
            "n_fields"
        ),
        "raw_text",
    )
    if strict and (error := malformed.orderBy("file_id", "line_no").first()):
        raise MalformedExportError(
            f"{error.reason} in file {error.file_id}, line {error.line_no}"
        )

    valid = validated.filter(is_data & reason.isNull()).withColumn(
        "fields", split_fields(record)
    )
    loaded = valid.select("file_id", "kind", "position", "header", "fields")
    write_table(loaded, f"{output_dir}/records.parquet")
    status = F.when(F.col("n_quarantined") > 0, deliveries.MALFORMED).otherwise(
        F.col("status")
    )
    report = files.join(counts, "file", "left").withColumn("status", status)
    write_table(report.drop("file", "header"), f"{output_dir}/files.parquet")
    return write_table(malformed, f"{output_dir}/quarantine.parquet")
