"""Shared input for all drift tests: value counts for a baseline and for later windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.quantiles import count_values
from ledgersift.sources.scratch import checkpoint


def period_after_baseline(date_col: str, baseline_end: date, unit: str) -> Column:
    """Truncate a date to its ``month`` or ``quarter``, or return null before ``baseline_end``."""
    return F.when(F.col(date_col) >= F.lit(baseline_end), F.trunc(date_col, unit))


@dataclass(frozen=True)
class Comparison:
    """Baseline and window counts ``n`` for each ``value``, including null, grouped by ``by``.

    ``windows`` also has the column named by ``period``. Each period is compared with its group's
    ``baseline``. Pre-aggregating makes the tests insensitive to skew from repeated values.
    """

    baseline: DataFrame
    windows: DataFrame
    by: Sequence[str]
    period: str

    @property
    def window_key(self) -> list[str]:
        return [*self.by, self.period]

    @classmethod
    def of(
        cls, values_df: DataFrame, period: str, by: Sequence[str] = ("feature",)
    ) -> "Comparison":
        """Count rows per ``value`` in one pass. Rows with a null period form the baseline."""
        counts = checkpoint(count_values(values_df, [*by, period]))
        is_baseline = F.col(period).isNull()
        return cls(
            counts.filter(is_baseline).drop(period),
            counts.filter(~is_baseline),
            by,
            period,
        )

    @classmethod
    def of_all_periods(
        cls,
        values_df: DataFrame,
        period: str,
        baseline_end: date,
        by: Sequence[str] = ("feature",),
    ) -> "Comparison":
        """Use every period as a window. Those starting before ``baseline_end`` form the baseline."""
        counts = checkpoint(count_values(values_df, [*by, period]))
        baseline_counts = counts.filter(F.col(period) < F.lit(baseline_end))
        return cls(
            baseline_counts.groupBy(*by, "value").agg(F.sum("n").alias("n")),
            counts,
            by,
            period,
        )
