"""Read and write Parquet or CSV tables on any file system that Spark supports."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FORMATS = ("auto", "parquet", "csv")

# Readers rely on the _SUCCESS marker to detect a complete write, but a cluster may disable it.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each one is read by a single task.
MAX_ROWS_PER_CSV_FILE = 200_000


def resolve_format(table_format: str) -> str:
    """Validate ``table_format`` and return ``parquet`` or ``csv``; ``auto`` resolves to Parquet."""
    if table_format not in FORMATS:
        raise ValueError(
            f"unknown format {table_format!r}; choose one of {', '.join(FORMATS)}"
        )
    return "parquet" if table_format == "auto" else table_format


def write_table(
    df: DataFrame,
    path: str,
    table_format: str = "parquet",
    options: Mapping | None = None,
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back from storage."""
    writer = (
        df.write.mode("overwrite")
        .option(_SUCCESS_MARKER_SETTING, True)
        .options(**(options or {}))
    )
    if resolve_format(table_format) == "csv":
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE).csv(path)
    else:
        writer.parquet(path)
    return read_table(df.sparkSession, path, df.schema, table_format)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    table_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_table``. With CSV, empty strings are read back as null."""
    reader = spark.read.schema(schema)
    if resolve_format(table_format) == "csv":
        return reader.options(**CSV_OPTIONS, multiLine=True).csv(path)
    return reader.parquet(path)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters.

    Using Arrow gives the optimizer a local relation of known size and avoids starting Python
    workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a Hadoop glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def read_first_bytes(spark: SparkSession, uri: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file listed by ``inputFiles``, decompressing if needed."""
    fs, path = resolve_hadoop_path(spark, unquote(uri))
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(path)
    stream = fs.open(path)
    with closing(codec.createInputStream(stream) if codec else stream) as content:
        return bytes(content.readNBytes(n_bytes))
