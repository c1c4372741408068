"""Train/validation/test splits and cross-validation folds for accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.ordered import with_positions
from ledgersift.preprocessing.labels import filter_labelled
from ledgersift.schema import KEY, LABEL, TRAIN_END, VALIDATION_END

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLIT_PERCENTAGES = (70, 15, 15)
SEED = 42


def filter_split(accounts: DataFrame, split: str) -> DataFrame:
    """Return the labelled accounts in the given split."""
    return filter_labelled(accounts).filter(F.col("split") == split)


def with_random_position(
    accounts: DataFrame, group_by: Sequence[str], seed: int
) -> DataFrame:
    """Add a pseudo-random ``position`` within each group, and the ``group_size``.

    The result is deterministic for a given seed and keys, regardless of partitioning or row order.
    """
    hashed_df = accounts.withColumn("_draw", F.xxhash64(F.lit(seed), KEY))
    return with_positions(hashed_df, group_by, ["_draw", KEY]).drop("_draw")


def stratified_split(
    accounts: DataFrame,
    percentages: Sequence[int] = SPLIT_PERCENTAGES,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled accounts with a ``split`` column, stratified by label.

    Split boundaries are exact percentages of each class, rounded down.
    """
    train_pct, validation_pct, test_pct = percentages
    if min(percentages) < 0 or train_pct + validation_pct + test_pct != 100:
        raise ValueError(
            f"split percentages must be non-negative and add up to 100: {percentages}"
        )

    def is_within_cutoff(percent: int) -> Column:
        return F.col("position") * 100 <= F.col("group_size") * percent

    split = (
        F.when(is_within_cutoff(train_pct), TRAIN)
        .when(is_within_cutoff(train_pct + validation_pct), VALIDATION)
        .otherwise(TEST)
    )
    ranked_df = with_random_position(filter_labelled(accounts), [LABEL], seed)
    return ranked_df.select(*accounts.columns, split.alias("split"))


def stratified_folds(accounts: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Return labelled accounts with a ``fold``; per-class fold sizes differ by at most one."""
    ranked_df = with_random_position(filter_labelled(accounts), [LABEL], seed)
    fold = ((F.col("position") - 1) % n_folds).cast("int")
    return ranked_df.select(*accounts.columns, fold.alias("fold"))


def time_split(
    accounts: DataFrame,
    date_column: str = "first_tx_date",
    train_end: date = TRAIN_END,
    validation_end: date = VALIDATION_END,
) -> DataFrame:
    """Add a chronological ``split`` based on ``date_column``. End dates are exclusive."""
    if train_end > validation_end:
        raise ValueError("the training period must not end after the validation period")
    split = (
        F.when(F.col(date_column) < F.lit(train_end), TRAIN)
        .when(F.col(date_column) < F.lit(validation_end), VALIDATION)
        .when(F.col(date_column).isNotNull(), TEST)
    )
    return accounts.withColumn("split", split)
