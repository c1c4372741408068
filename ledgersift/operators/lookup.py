"""Skew-resistant many-to-one joins."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ledgersift.functions.expressions import quoted, temp_column_name
from ledgersift.sources.scratch import checkpoint

BROADCAST_SETTING = "spark.ledgersift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 1000


class LookupTable:
    """A materialised lookup table with one or a few rows per key, for joining to larger tables.

    It is broadcast if its estimated size is within ``spark.ledgersift.broadcastBytes``. Otherwise
    both sides are shuffled and hot keys are salted: their rows are spread over all partitions and
    their lookup entries are replicated. Join keys must have the same types on both sides, and the
    comparison is null-safe. Set ``is_stored`` to skip checkpointing a table that is cheap to
    re-read.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], is_stored: bool = False):
        self._keys = list(keys)
        self._table = table if is_stored else checkpoint(table)
        (size_bytes,) = self._table.selectExpr(
            f"sum({_row_bytes_sql(table.schema)})"
        ).first()
        max_bytes = table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.is_small = (size_bytes or 0) <= int(max_bytes)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the table (a semi join)."""
        return self.attach(df, "semi")

    def with_membership(
        self, df: DataFrame, on: Sequence[str], flag_col: str
    ) -> DataFrame:
        """Add a boolean ``flag_col`` marking whether the key in the ``on`` columns is in the table.

        Optimised for inputs where nearly all rows match. For a large table, only the distinct keys
        of ``df`` are anti-joined against it. The unmatched keys are usually few enough to
        broadcast, which avoids shuffling the full rows.
        """
        lookup, flag_on_match = self, True
        if not self.is_small:
            key_map = dict(zip(on, self._keys, strict=True))
            unmatched_df = _join_null_safe(
                df.select(*on).distinct(), self._table, key_map, "anti"
            )
            lookup = LookupTable(unmatched_df, on)
            flag_on_match = False
        flagged_df = lookup._join(
            df, lookup._table.withColumn(flag_col, F.lit(flag_on_match)), "left", on
        )
        return flagged_df.fillna(not flag_on_match, [flag_col])

    def attach(
        self, df: DataFrame, how: str = "left", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join the table to ``df``; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

        ``on`` gives the join key columns of ``df`` if their names differ from the table's.
        """
        return self._join(df, self._table, how, on or self._keys)

    def _join(
        self, df: DataFrame, table: DataFrame, how: str, on: Sequence[str]
    ) -> DataFrame:
        key_map = dict(zip(on, self._keys, strict=True))
        if self.is_small:
            return _join_null_safe(df, F.broadcast(table), key_map, how)
        hot_key_hashes = _sample_hot_keys(df, F.xxhash64(*key_map))
        return _join_salted(df, table.hint("merge"), key_map, hot_key_hashes, how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table with one row per key to ``df``; see ``LookupTable``."""
    return LookupTable(table, keys).attach(df, how)


def skew_join_by_counts(
    df: DataFrame, table: DataFrame, keys: Sequence[str], row_count: Column
) -> DataFrame:
    """Inner-join a materialised table whose ``row_count`` estimates the rows per key in ``df``.

    Hot keys are identified from these counts and salted as in ``LookupTable``, which avoids the
    extra passes to estimate the table's size and sample ``df``.
    """
    hot_keys_df = (
        table.filter(row_count >= MIN_HOT_ROWS)
        .orderBy(row_count.desc())
        .limit(MAX_HOT_KEYS)
    )
    hot_key_hashes = [
        key_hash for (key_hash,) in hot_keys_df.select(F.xxhash64(*keys)).collect()
    ]
    return _join_salted(df, table, {key: key for key in keys}, hot_key_hashes, "inner")


def _join_salted(
    df: DataFrame,
    table: DataFrame,
    key_map: dict[str, str],
    hot_key_hashes: list[int],
    how: str,
) -> DataFrame:
    """Join with hot keys salted in ``df`` and their ``table`` rows replicated for every salt."""
    if not hot_key_hashes:
        return _join_null_safe(df, table, key_map, how)

    def is_hot_key(key_cols: Iterable[str]) -> Column:
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in hot_key_hashes)
        return F.expr(
            f"xxhash64({', '.join(map(quoted, key_cols))}) IN ({hash_literals})"
        )

    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt by input partition ID: it is stable across task retries, and it also
    # spreads out identical rows.
    salt = F.when(is_hot_key(key_map), F.spark_partition_id() % n_salts).otherwise(0)
    salts = F.sequence(
        F.lit(0), F.when(is_hot_key(key_map.values()), n_salts - 1).otherwise(0)
    )
    salt_col = temp_column_name()
    df = df.withColumn(salt_col, salt)
    table = table.withColumn(salt_col, F.explode(salts))
    return _join_null_safe(df, table, key_map | {salt_col: salt_col}, how).drop(
        salt_col
    )


def _row_bytes_sql(schema: StructType) -> str:
    """Return SQL for a conservative (high) estimate of a row's in-memory size in bytes."""
    size_exprs = [f"{16 + 16 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"8L * coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return " + ".join(size_exprs)


def _sample_hot_keys(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the most frequent key hashes in a sample. They affect performance, never results."""
    hot_keys_df = (
        df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
        .filter(F.col("count") >= MIN_HOT_ROWS * HOT_KEY_SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.digest for row in hot_keys_df.collect()]


def _join_null_safe(
    left: DataFrame, right: DataFrame, key_map: dict[str, str], how: str
) -> DataFrame:
    aliases = {name: temp_column_name() for name in key_map.values()}
    predicates = (
        f"{quoted(left_key)} <=> {quoted(aliases[right_key])}"
        for left_key, right_key in key_map.items()
    )
    condition = F.expr(" AND ".join(predicates))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
