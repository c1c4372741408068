"""Parquet tables written incrementally in numbered batches.

Each batch has its own directory and becomes visible only once Spark writes its ``_SUCCESS``
marker. Rewriting a batch overwrites it, so replays are idempotent. Each table supports one writer
at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.operators.lookup import LookupTable
from ledgersift.sources.tables import (
    estimated_bytes,
    glob_paths,
    resolve_hadoop_path,
    write_table,
)

# Compaction factor: a keyed table merges this many batches into one at each tier. Readers depend
# on this value, so it must not change for an existing table.
MERGE_EVERY = 8

_VERSION, _HASH = "_version", "_hash"
# Small pages let reads use Parquet's page index to skip pages outside the requested hashes.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 200}
_RANGE_BITS = 8


class BatchedTable:
    """An append-only table."""

    _write_options: dict = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs, optionally only those less than ``before``."""
        return [
            batch_id
            for batch_id in self._complete("*")
            if before is None or batch_id < before
        ]

    def is_empty(self, before: int | None = None) -> bool:
        return not self._last(before)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as the given batch and return the persisted rows."""
        self._schema = rows.schema
        return write_table(
            rows, f"{self.path}/batch={batch_id}", options=self._write_options
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batches earlier than ``before``."""
        return self._read(self.batches(before))

    def _complete(self, pattern: str) -> list[int]:
        markers = glob_paths(self.spark, f"{self.path}/batch={pattern}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def _last(self, before: int | None) -> list[int]:
        """Return a list containing the latest committed batch ID, or an empty list.

        Checks ``before - 1`` first so that streaming jobs avoid listing every batch.
        """
        previous = [] if before is None else self._complete(str(before - 1))
        return previous or self.batches(before)[-1:]

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise FileNotFoundError(
                f"no complete batch has been written to {self.path}"
            )
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        )


class TotalsTable(BatchedTable):
    """Running totals by key. The keys are bounded by date, so each batch holds a full snapshot."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        return self._read(self._last(before))

    def plus(self, totals: DataFrame, batch_id: int) -> DataFrame:
        """Return the snapshot preceding ``batch_id`` with that batch's ``totals`` added."""
        if self.is_empty(batch_id):
            return totals
        sums = [
            F.sum(name).alias(name) for name in totals.columns if name not in self.keys
        ]
        previous_totals = self.read(batch_id).select(*totals.columns)
        return totals.unionByName(previous_totals).groupBy(*self.keys).agg(*sums)


class KeyedTable(BatchedTable):
    """A merge-on-read table with one row per key, where each batch holds only changed rows.

    Files are sorted by a hash of the ``cluster`` columns (the keys by default), so point lookups
    skip most pages. Tiered compaction keeps the directory count and write amplification
    logarithmic in the number of batches. Batch IDs must be consecutive.
    """

    _write_options = _SMALL_PAGE_OPTIONS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        cluster: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._hash = F.expr(f"xxhash64({', '.join(cluster or keys)})")
        self._made: set[int] = set()

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``rows`` by key and return the persisted rows."""
        self._retire(before=batch_id)
        rows = rows.withColumns(
            {_VERSION: F.lit(batch_id).cast("long"), _HASH: self._hash}
        )
        ids_to_compact = sorted(
            set(_tier_batch_ids(batch_id - 1)) - set(_tier_batch_ids(batch_id))
        )
        if ids_to_compact and not self.is_empty(batch_id):
            rows = self._latest(self._read(ids_to_compact).unionByName(rows))
        persisted = super().write(rows.sortWithinPartitions(_HASH), batch_id)
        self._made.add(batch_id)
        return persisted.filter(F.col(_VERSION) == batch_id).drop(_VERSION, _HASH)

    def read(
        self,
        before: int | None = None,
        like: DataFrame | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Read the latest row per key, optionally filtered to the cluster keys in ``like``.

        ``like`` is evaluated twice and should be materialized. Callers that join on the keys anyway
        can pass ``exact=False`` to keep non-matching rows when removing them would need a shuffle.
        """
        batch_ids = [
            tier for last_id in self._last(before) for tier in _tier_batch_ids(last_id)
        ]
        versions = self._read(batch_ids)
        if like is not None:
            hashes = like.select(self._hash.alias(_HASH))
            versions = versions.filter(_hash_range_filter(hashes))
            if exact or _is_broadcastable(hashes):
                versions = versions.join(hashes, _HASH, "semi")
        return (self._latest(versions) if len(batch_ids) > 1 else versions).drop(
            _VERSION, _HASH
        )

    def new_keys(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return the distinct keys in ``rows`` that are not yet in the table.

        ``rows`` must be materialized and have no null keys. Any version shows that a key exists,
        so only the key columns are shuffled, and only once.
        """
        versions = self._read(
            [
                tier
                for last_id in self._last(before)
                for tier in _tier_batch_ids(last_id)
            ]
        )
        hashes = rows.select(self._hash.alias(_HASH))
        hash_lookup = LookupTable(hashes, [_HASH], is_stored=True)
        if hash_lookup.is_small:
            versions = hash_lookup.matching(versions.filter(_hash_range_filter(hashes)))
        return rows.select(*self.keys).distinct().join(versions, self.keys, "anti")

    def superseded(self) -> list[int]:
        """Return the batch IDs no longer needed for reads or for replaying the last batch."""
        batch_ids = self.batches()
        return (
            sorted(set(batch_ids[:-1]) - set(_tier_batch_ids(batch_ids[-1] - 1)))
            if batch_ids
            else []
        )

    def _retire(self, before: int) -> None:
        """Delete superseded batches written by this instance, keeping those from earlier runs."""
        for batch_id in {i for i in self._made if i < before} - set(
            _tier_batch_ids(before - 1)
        ):
            file_system, batch_dir = resolve_hadoop_path(
                self.spark, f"{self.path}/batch={batch_id}"
            )
            file_system.delete(batch_dir, True)
            self._made.remove(batch_id)

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_version = F.max(_VERSION).over(Window.partitionBy(*self.keys))
        flagged = versions.withColumn("_is_newest", F.col(_VERSION) == latest_version)
        return flagged.filter("_is_newest").drop("_is_newest")


def _tier_batch_ids(last_id: int) -> list[int]:
    """Return the batch IDs that make up a keyed table as of ``last_id``.

    The IDs are found by zeroing successive trailing digits of ``last_id`` in base ``MERGE_EVERY``.
    """
    if last_id < 0:
        return [last_id]
    return sorted(
        {
            last_id - last_id % MERGE_EVERY**level
            for level in range(last_id.bit_length() + 1)
        }
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def _hash_range_filter(hashes: DataFrame) -> Column:
    """Build a range predicate covering ``hashes``, or a no-op if it is not selective enough."""
    by_prefix = hashes.groupBy(F.shiftright(_HASH, 64 - _RANGE_BITS))
    ranges = sorted(
        row[1:] for row in by_prefix.agg(F.min(_HASH), F.max(_HASH)).collect()
    )

    def build_predicate(bounds: Sequence[tuple[int, int]]) -> str:
        in_range = f"{_HASH} >= {bounds[0][0]}L AND {_HASH} <= {bounds[-1][1]}L"
        if mid := len(bounds) // 2:
            return f"({in_range} AND ({build_predicate(bounds[:mid])} OR {build_predicate(bounds[mid:])}))"
        return f"({in_range})"

    if not ranges or sum(high - low for low, high in ranges) > 2**64 / 4:
        return F.lit(bool(ranges))
    return F.expr(build_predicate(ranges))
