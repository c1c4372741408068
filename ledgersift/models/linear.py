"""Loading and scoring with persisted linear models."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.numeric import sigmoid

INTERCEPT = "intercept"
MAX_TERMS = 10_000


class Term(NamedTuple):
    """A feature's weight, in log-odds per standardised unit, and its scaling parameters."""

    feature: str
    weight: float
    center: float
    spread: float

    def standardised(self) -> Column:
        """Return the standardised feature, imputing nulls with ``center``."""
        return F.coalesce((F.col(self.feature) - self.center) / self.spread, F.lit(0.0))


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one term per feature."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LinearModel":
        """Load a model from a table with one row per ``Term`` and an ``intercept`` row."""
        rows = weights_df.select(*Term._fields).take(MAX_TERMS + 1)
        if len(rows) > MAX_TERMS:
            raise ValueError(f"a linear model may have at most {MAX_TERMS} terms")
        terms = {row.feature: Term(*row) for row in sorted(rows)}
        if INTERCEPT not in terms:
            raise ValueError(f"the weights have no row named {INTERCEPT!r}")
        return cls(terms.pop(INTERCEPT).weight, tuple(terms.values()))

    def score(self, accounts: DataFrame) -> DataFrame:
        """Add each account's ``margin``, in log-odds, and its ``risk_score``."""
        contributions = (term.weight * term.standardised() for term in self.terms)
        margin_df = accounts.withColumn(
            "margin", sum(contributions, F.lit(self.intercept))
        )
        return margin_df.withColumn("risk_score", sigmoid(F.col("margin")))
