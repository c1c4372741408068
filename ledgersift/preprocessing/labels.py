"""Account labels derived from compliance review outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.schema import KEY, LABEL
from ledgersift.sources.exports import resolve_name_collisions


def account_labels(reviews_df: DataFrame) -> DataFrame:
    """Aggregate reviews into one row per reviewed account.

    ``label`` is 1 if any review found a mule, else 0 if any cleared the account, else null.
    ``confirmed_on`` and ``cleared_on`` are the earliest non-null decision dates for each outcome.
    """
    is_mule = F.col("is_mule")
    decided_on = F.col("decided_on")
    return (
        reviews_df.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.max(is_mule.cast("int")).alias(LABEL),
            F.min(F.when(is_mule, decided_on)).alias("confirmed_on"),
            F.min(F.when(~is_mule, decided_on)).alias("cleared_on"),
        )
    )


def with_labels(accounts_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Add each account's ``label``, which is null if the account has no review decision.

    An existing ``label`` column from the export is renamed to ``source_label``.
    """
    accounts_df = accounts_df.toDF(
        *resolve_name_collisions(accounts_df.columns, taken=[LABEL])
    )
    return accounts_df.join(account_labels(reviews_df).select(KEY, LABEL), KEY, "left")


def filter_labelled(accounts_df: DataFrame) -> DataFrame:
    """Return the accounts with a non-null ``label``."""
    return accounts_df.filter(F.col(LABEL).isNotNull())


def label_known_before(cutoff: Column) -> Column:
    """Return the point-in-time label before ``cutoff``, using the ``account_labels`` columns."""
    return F.when(F.col("confirmed_on") < cutoff, 1).when(
        F.col("cleared_on") < cutoff, 0
    )
