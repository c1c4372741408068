"""Deterministic, bounded training samples that are independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.tasks import text_column


def sample_excerpt(length: int) -> Column:
    """Return up to ``length`` characters of ``text``, from an offset derived from its hash."""
    n_starts = F.greatest(F.length(text_column()) - length + 1, F.lit(1))
    start = F.pmod(F.hash(text_column()), n_starts) + 1
    return F.substring(text_column(), start, length).alias("text")


def hashed_fraction(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def hash_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest hashes."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(limit)
