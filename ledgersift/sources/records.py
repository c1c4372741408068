"""Parallel reader for CSV files of any size whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a split cannot tell whether it starts
inside a quoted field. Here a lightweight first pass computes the quote state of every split. Most
splits contain only complete records and are read in place. Only splits with a record that crosses
a boundary are shuffled, which moves the rest of that record to the split where it starts.
The first pass is skipped when every file of the export fits in a single split.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.operators.reshape import union_all
from ledgersift.sources.fields import ends_inside_quotes
from ledgersift.sources.scratch import checkpoint_and_measure

POSITION = "_position"

# Limits the broadcast of splits that share a record. At the default split size this is over 100 TB.
MAX_SHARED_SPLITS = 1_000_000

_SPLIT_KEY = ["file", "start"]
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


class MalformedExportError(ValueError):
    """Raised when an export cannot be parsed into records with a single header."""


def _file_position() -> Column:
    """Return a position struct that sorts in file order. Use directly after a file scan.

    Row IDs alone are not enough, because Spark assigns splits to partitions by size, not offset.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
    )


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file split boundaries stable across passes, even if the executor count changes."""
    if spark.conf.get(_MIN_SPLITS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_SPLITS_SETTING)


def read_records(
    spark: SparkSession,
    path: str,
    line_sep: str,
    multi_line: bool = True,
    with_position: bool = True,
    keep_unclosed: bool = False,
) -> DataFrame:
    """Read each ``record`` under ``path`` with ``is_header``, ``is_unclosed`` and ``POSITION``.

    A blank line yields an empty record. An unclosed quote consumes the rest of its file, so the
    first pass fails fast on finding one unless ``keep_unclosed`` is set. Evaluate the result
    inside ``steady_splits``: it fails if split boundaries change in the second pass.
    """
    parts = [lines := _read_lines(spark, path, line_sep)]
    if multi_line and _has_mid_file_split(lines):
        splits, stats = checkpoint_and_measure(
            _with_record_groups(
                _split_quote_transitions(lines.filter("length < file_bytes"))
            ),
            F.struct(
                F.max("length").alias("split_bytes"),
                F.count_if("shares_a_record").alias("n_shared"),
                F.expr(
                    "min(file) FILTER (WHERE is_last AND ends_inside) AS unclosed_file"
                ),
            ),
        )
        if stats.unclosed_file is not None and not keep_unclosed:
            raise MalformedExportError(
                f"a quote in {stats.unclosed_file} is never closed"
            )
        if stats.n_shared > MAX_SHARED_SPLITS:
            raise ValueError(
                f"{path} has too many splits; raise spark.sql.files.maxPartitionBytes"
            )
        splits_match = (
            f"start % {stats.split_bytes} = 0 AND length <= {stats.split_bytes}"
        )
        lines = _assert_splits_unchanged(
            lines, splits_match if stats.split_bytes else "length = file_bytes"
        )
        parts = _partition_by_record_group(lines, splits) if stats.n_shared else [lines]
    elif multi_line:
        parts = [_assert_splits_unchanged(lines, "length = file_bytes")]

    passthrough_cols = [POSITION] if with_position else []
    records = union_all(
        _join_multiline_records(part, passthrough_cols, line_sep, multi_line)
        for part in parts
    )
    return records.withColumn("record", _strip_carriage_return("record"))


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        rf"IF(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def _read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read each ``line`` with flags for whether it ends inside quotes.

    ``opens`` assumes the line starts outside quotes; ``stays_open`` assumes it starts inside.
    """
    line = F.col("line")
    has_quote = line.contains('"')
    return (
        spark.read.text(path, lineSep=line_sep)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_block_length").alias("length"),
            F.col("_metadata.file_size").alias("file_bytes"),
            _file_position().alias(POSITION),
        )
        .select(
            "*",
            f"{POSITION}.*",
            (has_quote & ends_inside_quotes(line)).alias("opens"),
            (~has_quote | ends_inside_quotes(F.concat(F.lit('"'), line))).alias(
                "stays_open"
            ),
        )
    )


def _has_mid_file_split(lines: DataFrame) -> bool:
    """Return whether any planned split starts mid-file, without reading any data."""
    partitions = lines._jdf.queryExecution().toRdd().partitions()
    return any(
        split.start() > 0 for partition in partitions for split in partition.files()
    )


def _split_quote_transitions(lines: DataFrame) -> DataFrame:
    """Return one row per split summarizing how its lines change the quote state.

    A line either resets the state (its end state is independent of its start state), toggles it,
    or leaves it unchanged. A split is therefore described by the state after its last reset, if any
    (``settled_as``), and the number of toggles since (``flips``). ``closes_at`` is the row that
    ends a record continued from the previous split.
    """
    reset_filter = "FILTER (WHERE opens = stays_open)"
    return (
        lines.groupBy(
            *_SPLIT_KEY,
            "length",
            F.expr("IF(opens AND NOT stays_open, row, NULL) AS flip"),
        )
        .agg(
            F.expr(f"max_by(int(opens), row) {reset_filter} AS settled_as"),
            F.expr(f"max(row) {reset_filter} AS settled_at"),
            F.expr("min(row) FILTER (WHERE NOT stays_open) AS closes_at"),
            F.expr("min(row) AS first_row"),
            F.expr("max(row) AS last_row"),
        )
        .groupBy(*_SPLIT_KEY, "length")
        .agg(
            F.expr("max_by(settled_as, settled_at) AS settled_as"),
            F.expr("coalesce(max(settled_at), -1) AS settled_at"),
            F.expr("collect_list(flip) AS flips"),
            F.expr("min(closes_at) AS closes_at"),
            F.expr("min(first_row) AS first_row"),
            F.expr("max(last_row) AS last_row"),
        )
        .withColumn("flips", F.expr("size(filter(flips, row -> row > settled_at))"))
    )


def _with_record_groups(splits: DataFrame) -> DataFrame:
    """Add each split's final quote state (``ends_inside``) and the ``group`` of its last line.

    A group consists of the complete records that start in the same split.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    # Toggles are cumulative from the start of the file, so subtract those before the last reset.
    last_reset = F.last(
        F.expr("settled_as - (all_flips - flips)"), ignorenulls=True
    ).over(file_window)
    ends_inside = (F.coalesce(last_reset, F.lit(0)) + F.col("all_flips")) % 2 == 1
    starts_group = F.expr("NOT starts_inside OR closes_at IS NOT NULL")
    return (
        splits.withColumn("all_flips", F.sum("flips").over(file_window))
        .withColumn("ends_inside", ends_inside)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .select(
            "*",
            F.expr("starts_inside OR ends_inside AS shares_a_record"),
            F.count_if(starts_group).over(file_window).alias("group"),
            F.lead("start").over(file_window).isNull().alias("is_last"),
        )
    )


def _assert_splits_unchanged(lines: DataFrame, condition: str) -> DataFrame:
    message = "the export was split differently in its two passes"
    return lines.filter(F.assert_true(F.expr(condition), message).isNull())


def _partition_by_record_group(lines: DataFrame, splits: DataFrame) -> list[DataFrame]:
    """Return the lines of self-contained splits unshuffled, and the rest repartitioned by group."""
    shared_splits = splits.filter("shares_a_record").select(
        *_SPLIT_KEY, "group", "starts_inside", "closes_at", "first_row", "last_row"
    )
    in_previous_group = "coalesce(starts_inside AND row <= closes_at, false)"
    repartitioned = (
        _assert_splits_unchanged(
            lines.join(F.broadcast(shared_splits), _SPLIT_KEY),
            "row BETWEEN first_row AND last_row",
        )
        .repartition("file", F.col("group") - F.expr(f"int({in_previous_group})"))
        .sortWithinPartitions(POSITION)
    )
    return [lines.join(F.broadcast(shared_splits), _SPLIT_KEY, "anti"), repartitioned]


def _join_multiline_records(
    lines: DataFrame, passthrough_cols: Sequence[str], line_sep: str, multi_line: bool
) -> DataFrame:
    """Concatenate lines into records. Partitions must hold complete records with lines in order.

    A window function could do the same, but would shuffle the entire file.
    """

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, header_file_ids = [], np.array([-1])
        for incoming in chain(([batch] for batch in batches if len(batch)), [[]]):
            if not pending + incoming:
                return
            batch = pa.concat_batches(pending + incoming)
            file_ids, is_header_candidate, opens, stays_open = map(
                np.asarray, batch.columns[-4:]
            )
            must_end = np.append(file_ids[1:] != file_ids[:-1], not incoming) | (
                not multi_line
            )
            stays_open = np.where(np.append(True, must_end[:-1]), opens, stays_open)
            n_toggles = np.cumsum(opens & ~stays_open)
            line_numbers = np.arange(1, len(batch) + 1)
            last_reset = np.maximum.accumulate(
                np.where(opens == stays_open, line_numbers, 0)
            )
            ends_inside = (
                np.append(0, opens - n_toggles)[last_reset] + n_toggles
            ) % 2 == 1

            offsets = np.append(0, line_numbers[must_end | ~ends_inside]).astype(
                np.int32
            )
            is_header = is_header_candidate[record_starts := offsets[:-1]]
            header_file_ids = np.append(
                header_file_ids[-1], file_ids[record_starts[is_header]]
            )
            is_header[np.flatnonzero(is_header)] = (
                header_file_ids[1:] != header_file_ids[:-1]
            )
            text = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), line_sep
            )
            flags = {
                "is_header": is_header,
                "is_unclosed": ends_inside[offsets[1:] - 1],
            }
            passthrough = {
                name: batch[name].take(record_starts) for name in passthrough_cols
            }
            yield pa.record_batch({"record": text, **flags, **passthrough})
            pending = [batch[offsets[-1] :]] if offsets[-1] < len(batch) else []

    output_template = lines.selectExpr(
        "line AS record",
        "opens AS is_header",
        "opens AS is_unclosed",
        *passthrough_cols,
    )
    metadata_exprs = (
        "shiftrightunsigned(xxhash64(file), 1)",
        r"start = 0 AND line NOT IN ('', '\r')",
    )
    input_df = lines.selectExpr(
        "line", *passthrough_cols, *metadata_exprs, "opens", "stays_open"
    )
    return input_df.mapInArrow(join_lines, output_template.schema)
