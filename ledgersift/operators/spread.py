"""Repartitioning based on input size.

Spark coalesces shuffle partitions by compressed size. Narrow numeric rows compress so well that a
task can receive millions of them, and it buffers them once for every sort and aggregation it runs.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from ledgersift.sources.tables import resolve_hadoop_path

TASK_BYTES_SETTING = "spark.ledgersift.inputBytesPerTask"
DEFAULT_TASK_BYTES = 8 * 1024 * 1024


def repartition_by_input_size(df: DataFrame, key: str) -> DataFrame:
    """Shuffle by ``key``, with a task for every ``spark.ledgersift.inputBytesPerTask`` of input.

    No key may hold a large share of ``rows``. Spark sizes the tasks itself if one per core is
    enough. Otherwise there are no fewer than in any other shuffle, so that a later join on the
    key leaves these rows in place.
    """
    spark = df.sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    n_tasks = 1 + _input_bytes(df) // bytes_per_task
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(
        max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), key
    )


def _input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the DataFrame's input files, in bytes."""
    files = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return sum(file_system.getFileStatus(path).getLen() for file_system, path in files)
