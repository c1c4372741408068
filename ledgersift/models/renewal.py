"""Production model retraining: monitor drift, train a challenger, and promote it if better."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.drift.comparison import Comparison
from ledgersift.drift.stability import PSI_THRESHOLD, population_stability
from ledgersift.evaluation.metrics import ranking_metrics
from ledgersift.models.backtest import (
    FEATURES,
    labelled_accounts_before,
    with_review_labels,
)
from ledgersift.models.classifiers import Classifier, Logistic
from ledgersift.models.training import RiskModel, TrainingSet, score_models_long
from ledgersift.operators.quantiles import count_values
from ledgersift.operators.reshape import unpivot_numeric
from ledgersift.preprocessing.labels import filter_labelled
from ledgersift.schema import KEY, LABEL
from ledgersift.sources.batches import BatchedTable
from ledgersift.sources.tables import small_table


@dataclass(frozen=True)
class RetrainingPolicy:
    """Settings for drift detection, retraining and holdout evaluation."""

    classifier: Classifier = Logistic()
    psi_limit: float = PSI_THRESHOLD
    watched_months: int = 3
    training_months: int = 12
    holdout_percent: int = 25


class RetrainingCheck(NamedTuple):
    """A retraining log entry. ``model_date`` identifies the production model after the check.

    ``action`` is ``first_model``, ``no_drift``, ``promoted``, ``kept`` if the challenger was no
    better, or ``too_few_labels`` if no challenger could be trained.
    """

    checked_on: date
    action: str
    model_date: date | None
    drifted_feature: str | None = None
    psi: float | None = None
    n_train: int | None = None
    auc_production: float | None = None
    auc_challenger: float | None = None


_LOG_SCHEMA = """
    checked_on date, action string, model_date date, drifted_feature string, psi double,
    n_train bigint, auc_production double, auc_challenger double
"""


class ModelRetrainer:
    """Manages a directory of early-life risk models and the log of their retraining checks.

    A check is committed when its log entry is written, after its model is saved. An interrupted
    run therefore resumes at the uncommitted check without repeating earlier ones.
    """

    def __init__(
        self,
        early_life_df: DataFrame,
        reviews_df: DataFrame,
        base_dir: str,
        policy: RetrainingPolicy = RetrainingPolicy(),
    ):
        self._spark = early_life_df.sparkSession
        self._accounts = with_review_labels(early_life_df, reviews_df)
        self._folder = base_dir
        self._policy = policy
        self._log = BatchedTable(self._spark, f"{base_dir}/log")

    def run(self, check_dates: Iterable[date]) -> DataFrame:
        """Run the checks dated after the last logged check, and return the log.

        Each check date should be the first day of a month.
        """
        last_check = self._last_check()
        for check_date in sorted(check_dates):
            if last_check is None or check_date > last_check.checked_on:
                last_check = self._check(
                    check_date, last_check.model_date if last_check else None
                )
                self._log.write(
                    small_table(self._spark, [last_check], _LOG_SCHEMA),
                    check_date.toordinal(),
                )
        return self._log.read()

    def production_model(self) -> RiskModel | None:
        """Load the production model as of the latest check, or return None if there is none."""
        check = self._last_check()
        return (
            RiskModel.load(self._path(check.model_date))
            if check and check.model_date
            else None
        )

    def _last_check(self) -> RetrainingCheck | None:
        if self._log.is_empty():
            return None
        return RetrainingCheck(*self._log.read().orderBy(F.desc("checked_on")).first())

    def _path(self, model_date: date) -> str:
        return f"{self._folder}/models/{model_date}"

    def _check(self, check_date: date, model_date: date | None) -> RetrainingCheck:
        check = RetrainingCheck(check_date, "no_drift", model_date)
        if model_date is not None:
            feature, psi = self._largest_drift(check_date, model_date)
            check = check._replace(psi=psi)
            if psi is None or psi <= self._policy.psi_limit:
                return check
            check = check._replace(drifted_feature=feature)

        recent_df = filter_labelled(
            self._matured(check_date, self._policy.training_months)
        )
        train_set = TrainingSet(recent_df.filter(~self._is_held_out()), FEATURES)
        check = check._replace(n_train=train_set.n_accounts)
        if not train_set.has_both_classes:
            return check._replace(action="too_few_labels")

        models = {"challenger": train_set.fit(self._policy.classifier)}
        if model_date is not None:
            models["production"] = RiskModel.load(self._path(model_date))
        scores_df = score_models_long(
            recent_df.filter(self._is_held_out()), models, [LABEL], "model"
        )
        auc = dict(
            ranking_metrics(scores_df, ["model"]).select("model", "roc_auc").collect()
        )
        check = check._replace(
            auc_production=auc.get("production"), auc_challenger=auc.get("challenger")
        )
        if model_date is not None and (check.auc_challenger or 0) <= (
            check.auc_production or 0
        ):
            return check._replace(action="kept")
        models["challenger"].save(self._path(check_date))
        return check._replace(
            action="promoted" if model_date else "first_model", model_date=check_date
        )

    def _is_held_out(self) -> Column:
        """Flag a fixed holdout set that no model trains on, so any two can be compared fairly."""
        return F.pmod(F.xxhash64(KEY), F.lit(100)) < self._policy.holdout_percent

    def _matured(self, cutoff_date: date, n_months: int) -> DataFrame:
        """Return accounts whose early life ended in the ``n_months`` before ``cutoff_date``."""
        return labelled_accounts_before(self._accounts, cutoff_date, n_months)

    def _largest_drift(
        self, check_date: date, model_date: date
    ) -> tuple[str | None, float | None]:
        """Return the feature that drifted most from the model's training window, and its PSI."""

        def count_feature_values(accounts: DataFrame) -> DataFrame:
            return count_values(
                unpivot_numeric(accounts, [], FEATURES.numeric), ["feature"]
            )

        baseline_df = count_feature_values(
            self._matured(model_date, self._policy.training_months)
        )
        current_df = count_feature_values(
            self._matured(check_date, self._policy.watched_months)
        )
        drift_df = population_stability(
            Comparison(
                baseline_df,
                current_df.withColumn("day", F.lit(check_date)),
                ["feature"],
                "day",
            )
        )
        max_psi_row = (
            drift_df.select("feature", "psi").orderBy(F.desc("psi"), "feature").first()
        )
        return max_psi_row or (None, None)
