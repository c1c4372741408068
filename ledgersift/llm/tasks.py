"""Helpers for running array kernels on size-bounded chunks in Spark tasks.

Spark sizes Arrow batches mainly by row count, but document lengths vary a thousandfold. These
helpers split batches by bytes, so a kernel's memory use depends on ``chunk_bytes`` and the largest
row. A kernel returns its columns as NumPy arrays, Arrow arrays or lists, in schema order.
"""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.functions.expressions import temp_column_name
from ledgersift.llm.arrays import lengths_to_offsets, run_offsets
from ledgersift.sources.scratch import new_scratch_path
from ledgersift.sources.tables import resolve_hadoop_path

CHUNK_BYTES = 2 * 1024 * 1024

_PACKAGE = Path(__file__).parents[1]
_CONTEXTS_WITH_PACKAGE = WeakSet()


def text_column() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_digest() -> Column:
    """Return a 128-bit ``digest`` of the text for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(text_column(), 256), 1, 32)).alias("digest")


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns ``kernel`` computes from ``input_col``. No other column leaves the JVM."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, end in pairwise(_chunk_boundaries([values], chunk_bytes)):
                yield _to_record_batch(
                    kernel(values[start:end]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter on its result.
    udf = F.arrow_udf(compute, spark_schema).asNondeterministic()
    temp_col = temp_column_name()
    output_cols = {name: F.col(temp_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_col, udf(input_col)).withColumns(output_cols).drop(temp_col)
    )


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each chunk of ``df`` and return the resulting rows."""
    return map_partitions(df, lambda chunks: map(kernel, chunks), schema, chunk_bytes)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but for a kernel that keeps state across a partition's chunks."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(_chunk_boundaries(batch.columns, chunk_bytes))
        )
        return (_to_record_batch(columns, arrow_schema) for columns in kernel(chunks))

    return df.mapInArrow(compute, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Shuffle by the integer ``key`` and pass ``kernel`` chunks of whole groups and their offsets.

    Unlike ``applyInArrow``, this batches many small groups into one call. The caller must keep
    the size of each group bounded.
    """
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_group(batches, key, chunk_bytes):
            yield _to_record_batch(
                kernel(chunk, run_offsets(chunk[key].to_numpy())), arrow_schema
            )

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(compute, spark_schema)
    )


def write_shared_file(
    spark: SparkSession, purpose: str, suffix: str, content: bytes
) -> str:
    """Write a new file to the shared scratch directory and return its path."""
    location = new_scratch_path(spark, purpose) + suffix
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return location


def _prepare_arrow_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors so kernels are importable even when running from source."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_shared_file(spark, _PACKAGE.name, ".zip", buffer.getvalue())
    )
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _chunk_boundaries(
    columns: Sequence[pa.Array], chunk_bytes: int, candidates: np.ndarray | None = None
) -> np.ndarray:
    """Select the row offsets from ``candidates`` that give chunks of about ``chunk_bytes``."""
    row_bytes = np.full(len(columns[0]), 16 * len(columns))
    for column in columns:
        if pa.types.is_list(column.type):
            row_bytes += 8 * pc.list_value_length(column).fill_null(
                0
            ).to_numpy().astype(np.int64)
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    if candidates is None:
        candidates = np.arange(len(row_bytes) + 1)
    return candidates[
        run_offsets(lengths_to_offsets(row_bytes)[candidates[:-1]] // chunk_bytes)
    ]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        merged = pa.concat_batches([*pending, batch])
        bounds = _chunk_boundaries(
            merged.columns, chunk_bytes, run_offsets(merged[key].to_numpy())
        )
        *complete, last = (merged[start:end] for start, end in pairwise(bounds))
        yield from complete
        pending = [last]
    yield from pending
