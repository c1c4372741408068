"""Base classes for streaming jobs that read files from a source directory and write tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgersift.preprocessing.transactions import (
    accepted_postings,
    known_accounts,
    validate_postings,
)
from ledgersift.schema import ACCOUNTS, KEY, MOVEMENTS, Layout
from ledgersift.sources.batches import BatchedTable, KeyedTable
from ledgersift.sources.exports import normalize_header
from ledgersift.sources.scratch import new_scratch_path
from ledgersift.sources.tables import small_table


def _string_columns_ddl(layout: Layout) -> str:
    names = (
        normalize_header(layout.header_of(column), layout) for column in layout.columns
    )
    return ", ".join(f"{name} string" for name in names)


ACCOUNT_RECORDS_SCHEMA = f"line_no bigint, {_string_columns_ddl(ACCOUNTS)}"
POSTINGS_SCHEMA = f"{_string_columns_ddl(MOVEMENTS)}, delivered_on date"

# By default Spark ignores files over a week older than the newest, which could skip restored files.
MAX_FILE_AGE = "36500d"

# Spark's micro-batch IDs start at 0.
BEFORE_FIRST_BATCH = -1


def create_account_key_table(accounts: DataFrame) -> KeyedTable:
    """Store the distinct account keys so that each batch can look them up without a full scan."""
    key_table = KeyedTable(
        accounts.sparkSession, new_scratch_path(accounts.sparkSession, "keys"), [KEY]
    )
    key_table.write(accounts.select(KEY).distinct(), 0)
    return key_table


class StreamJob(ABC):
    """Streams Parquet files from a source directory and incrementally updates ``table``.

    Spark checkpoints the files in each micro-batch and, on restart, replays an incomplete batch
    with the same ID. A batch reads only the state of earlier batches and overwrites only its own
    output, which gives exactly-once semantics.
    """

    schema: str
    table: BatchedTable

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``process``. Spark manages any state."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""
        return self.table.read()

    def start(
        self, source_dir: str, files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(reader.parquet(source_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .foreachBatch(self.process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available new files, then stop the stream and return the result."""
        self.start(source_dir, files_per_batch, availableNow=True).awaitTermination()
        if self.table.is_empty():
            empty_df = small_table(self.spark, [], self.schema)
            self.process(self.transform(empty_df), BEFORE_FIRST_BATCH)
        return self.result()


class PostingStreamJob(StreamJob):
    """Base class for jobs that process raw postings against a static set of cleaned ``accounts``.

    Joins and aggregations run as batch operations inside ``process``. Unlike a streaming join or
    deduplication, this can spread a skewed account key across many tasks.
    """

    schema = POSTINGS_SCHEMA

    def __init__(self, accounts: DataFrame, output_dir: str):
        super().__init__(accounts.sparkSession, output_dir)
        self.known = known_accounts(accounts)

    def cleaned(self, raw_postings: DataFrame) -> DataFrame:
        """Validate raw postings and return the accepted ones as cleaned transactions."""
        return accepted_postings(validate_postings(raw_postings, self.known))
