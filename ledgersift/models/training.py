"""Fitting, saving and applying a risk model."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.expressions import quoted, sql_literal
from ledgersift.models.categories import (
    fit_woe_encoding,
    woe_for_scoring,
    with_woe_encoding,
)
from ledgersift.models.classifiers import Classifier, DecisionTree
from ledgersift.models.inputs import Features, fit_input_stages
from ledgersift.preprocessing.labels import filter_labelled
from ledgersift.schema import KEY, LABEL
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import glob_paths, read_table, small_table, write_table

# Solvers make many passes over the data, so tasks should be neither tiny nor too large to cache.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 1_000_000
MAX_SMALL_TASKS = 64
PARALLEL_FITS = 8

_METADATA_SCHEMA = """
    kind string, numeric array<string>, categorical array<string>, weights array<double>
"""


@dataclass(frozen=True)
class RiskModel:
    """Fitted preprocessing stages and a classifier, combined in one Spark ML pipeline.

    ``evidence`` is the WoE encoding table for the categorical features, if any. For logistic
    regression, ``weights`` holds the coefficients in feature order, followed by the intercept.
    """

    pipeline: PipelineModel
    kind: str
    features: Features
    evidence: DataFrame | None = None
    weights: Sequence[float] = ()

    @property
    def classifier(self) -> Transformer:
        return self.pipeline.stages[-1]

    @property
    def has_trees(self) -> bool:
        return self.classifier.hasParam("maxDepth")

    def with_inputs(self, accounts: DataFrame) -> DataFrame:
        """Add the preprocessed input columns and all pipeline output columns."""
        if self.evidence is not None:
            accounts = with_woe_encoding(
                accounts, self.features.categorical, self.evidence
            )
        return self.pipeline.transform(accounts)

    def score(self, accounts: DataFrame, output_col: str = "risk_score") -> DataFrame:
        """Add the probability that each account is a mule."""
        scored_df = self.with_inputs(accounts)
        if self.classifier.hasParam("probabilityCol"):
            probability = vector_to_array(F.col("probability"))[1]
        else:
            probability = F.col("prediction")
        return scored_df.select(
            *map(quoted, accounts.columns), probability.alias(output_col)
        )

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)
        metadata = [
            (self.kind, self.features.numeric, self.features.categorical, self.weights)
        ]
        write_table(
            small_table(SparkSession.active(), metadata, _METADATA_SCHEMA),
            f"{path}/inputs",
        )
        if self.evidence is not None:
            write_table(woe_for_scoring(self.evidence), f"{path}/evidence")

    @classmethod
    def load(cls, path: str) -> "RiskModel":
        spark = SparkSession.active()
        kind, *feature_lists, weights = read_table(
            spark, f"{path}/inputs", _METADATA_SCHEMA
        ).first()
        woe_paths = glob_paths(spark, f"{path}/evidence")
        woe_df = spark.read.parquet(*woe_paths) if woe_paths else None
        return cls(
            PipelineModel.load(path), kind, Features(*feature_lists), woe_df, weights
        )


class TrainingSet:
    """Labelled accounts, counted and preprocessed once for reuse across classifiers.

    ``accounts`` is read several times and should be materialised or checkpointed.
    """

    def __init__(self, accounts: DataFrame, features: Features):
        self.spark = accounts.sparkSession
        self.features = features
        self._rows = filter_labelled(accounts).select(KEY, LABEL, *features.names)
        counts_df = self._rows.select(F.count("*"), F.count_if(F.col(LABEL) == 1))
        self.n_accounts, self.n_positive = counts_df.first()
        self._prepared: dict[bool, tuple[list[Transformer], DataFrame]] = {}

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n_accounts

    def constant_score(self, classifier: Classifier) -> float | None:
        """Return the fallback score given to every account when no model can be fitted.

        A decision tree uses the raw positive rate, or None for an empty training set. The other
        classifiers work in log-odds, so their rate is smoothed to lie strictly between 0 and 1.
        """
        if isinstance(classifier, DecisionTree):
            return self.n_positive / self.n_accounts if self.n_accounts else None
        return (self.n_positive + 1) / (self.n_accounts + 2)

    def fit(self, classifier: Classifier) -> RiskModel:
        """Train a model, falling back to ``constant_score`` if either class is missing."""
        if not self.has_both_classes:
            score_sql = f"double({sql_literal(self.constant_score(classifier))})"
            return RiskModel(
                PipelineModel([_prediction_transformer(score_sql)]),
                classifier.name,
                self.features,
            )
        (preprocessor, assembler), _ = self._vectors(classifier.standardise)
        model = self.solve(classifier)
        stages = [preprocessor, assembler, model]
        weights = []
        if isinstance(model, LogisticRegressionModel):
            weights = [*model.coefficients.toArray().tolist(), model.intercept]
            stages = [
                preprocessor,
                _logistic_sql_transformer(weights, self.features.inputs),
            ]
        pipeline = PipelineModel(stages)
        return RiskModel(
            pipeline, classifier.name, self.features, self._evidence, weights
        )

    def solve(self, classifier: Classifier) -> Model:
        """Fit the classifier on the feature vectors and return the underlying Spark ML model."""
        _, vectors_df = self._vectors(classifier.standardise)
        return classifier.fit(vectors_df)

    @cached_property
    def _evidence(self) -> DataFrame | None:
        if not self.features.categorical:
            return None
        base_rate = self.n_positive / self.n_accounts
        return fit_woe_encoding(self._rows, self.features.categorical, base_rate)

    def _vectors(self, standardise: bool) -> tuple[list[Transformer], DataFrame]:
        """Return the fitted input stages and the training feature vectors.

        Trees sample their candidate thresholds by partition and row position. The rows are
        therefore partitioned and sorted by key, with a partition count derived from the row count,
        so the model is independent of both the storage layout and the cluster size.
        """
        if standardise not in self._prepared:
            n_partitions = max(
                min(MAX_SMALL_TASKS, math.ceil(self.n_accounts / MIN_ROWS_PER_TASK)),
                math.ceil(self.n_accounts / MAX_ROWS_PER_TASK),
            )
            df = with_woe_encoding(
                self._rows, self.features.categorical, self._evidence, True
            )
            df = df.repartition(n_partitions, KEY).sortWithinPartitions(KEY)
            if standardise:
                df = checkpoint(df, keep_partitions=True)
            stages = fit_input_stages(df, self.features, standardise)
            vectors_df = PipelineModel(stages).transform(df).select(LABEL, "features")
            self._prepared[standardise] = stages, checkpoint(
                vectors_df, keep_partitions=True
            )
        return self._prepared[standardise]


def _prediction_transformer(expression: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS prediction FROM __THIS__"
    )


def _logistic_sql_transformer(
    weights: Sequence[float], input_cols: Sequence[str]
) -> SQLTransformer:
    """Build a transformer that evaluates a logistic regression as a SQL expression.

    This scores without assembling vectors. It also drops the training summary, whose session
    reference makes the model unserialisable in Spark 4.1 once the session has used ``Observation``.
    """
    weighted_cols = zip(weights[:-1], input_cols, strict=True)
    terms = [
        sql_literal(weights[-1]),
        *(f"{sql_literal(w)} * {name}" for w, name in weighted_cols),
    ]
    return _prediction_transformer(f"1 / (1 + exp(-({' + '.join(terms)})))")


def run_in_parallel[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent fits concurrently, since one fit's short jobs underutilise the cluster."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def score_models_long(
    accounts: DataFrame,
    models: dict[str, RiskModel],
    id_cols: Sequence[str],
    model_col: str,
) -> DataFrame:
    """Return one row per account and model, with the model name in ``model_col`` and ``score``."""
    for name, model in models.items():
        accounts = model.score(accounts, name)
    return accounts.unpivot(
        list(id_cols), [quoted(name) for name in models], model_col, "score"
    )
