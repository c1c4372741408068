"""Extract scoring runs and labelled cases from the screening feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.preprocessing.labels import filter_labelled, with_labels
from ledgersift.schema import KEY

RUN_KEY = ("screener", "scored_on")

# Default decision threshold. Accounts scoring at or above it are flagged.
THRESHOLD = 0.5


def get_valid_scores(feed: DataFrame) -> DataFrame:
    """Return each run's scores in [0, 1], dropping failed scores and duplicate rows."""
    valid_df = feed.filter(F.col("score").between(0, 1))
    return valid_df.select(*RUN_KEY, KEY, F.abs("score").alias("score")).distinct()


def get_labelled_cases(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the valid scores of accounts with a known ``label``."""
    return filter_labelled(with_labels(get_valid_scores(feed), reviews))
