"""Co-training (Blum and Mitchell, 1998): each view pseudo-labels training data for the other.

In every round both classifiers score all unlabelled documents on the cluster, and each adds its
most confident predictions to the other's training set. Only those rows and a bounded sample of
labelled rows are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.quality.classifier import (
    Classifier,
    fit_logistic_regression,
    sigmoid,
)
from ledgersift.llm.quality.views import VIEWS, build_document_views
from ledgersift.llm.sampling import hash_sample
from ledgersift.llm.tasks import map_chunks
from ledgersift.sources.scratch import checkpoint


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are used, with a quarter held out for calibration.
    In each of ``n_rounds``, a view pseudo-labels about ``per_round`` documents, stratified by
    class, whose calibrated probability is at least ``confidence``.
    """

    max_labelled: int = 6000
    n_rounds: int = 2
    per_round: int = 500
    confidence: float = 0.97
    n_features: int = 256


class CoTrainedModel(NamedTuple):
    """Calibrated per-view classifiers, their ensemble weights and received pseudo-label counts."""

    classifiers: list[Classifier]
    blend: np.ndarray
    n_received: list[int]

    def log_odds(self, views: pa.RecordBatch) -> np.ndarray:
        """Return the log-odds as an array of shape ``(n_rows, n_views)``."""
        pairs = zip(self.classifiers, VIEWS, strict=True)
        return np.stack(
            [classifier.log_odds(views[view]) for classifier, view in pairs], axis=1
        )

    def scores(self, views: pa.RecordBatch) -> list[np.ndarray]:
        """Return the ensemble probabilities, followed by those of each view."""
        view_logits = self.log_odds(views)
        return [
            sigmoid(view_logits @ self.blend[:-1] + self.blend[-1]),
            *sigmoid(view_logits).T,
        ]


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id`` and each target's positive-class probability for every input row.

    ``<target>_score`` combines ``<target>_by_content`` and ``<target>_by_metadata``. The targets
    are binary (0 or 1) columns of ``labels``. Multiple labels for a ``doc_id`` are resolved by
    majority vote; ties, nulls and unknown ids are ignored. With no labels, every score is 0.5.
    """
    views = checkpoint(build_document_views(docs, metadata))
    models = [
        co_train(views, _get_target_labels(labels, target), settings)
        for target in targets
    ]
    suffixes = ["score", *(f"by_{view}" for view in VIEWS)]
    score_fields = [
        f"`{target}_{suffix}` double" for target in targets for suffix in suffixes
    ]

    def score_chunk(chunk: pa.RecordBatch) -> list:
        return [
            chunk["doc_id"],
            *(column for model in models for column in model.scores(chunk)),
        ]

    return map_chunks(views, score_chunk, ", ".join(["doc_id long", *score_fields]))


def co_train(
    views: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> CoTrainedModel:
    """Fit on materialized ``build_document_views`` output, with at most one ``label`` per ``doc_id``."""
    labelled = checkpoint(
        views.select("doc_id", "key").distinct().join(labels, "doc_id")
    )
    sample = _collect_features(
        views, hash_sample(labelled.select("key", "label"), settings.max_labelled)
    )
    is_holdout = np.arange(len(sample)) % 4 == 3
    seed_set = sample.filter(~is_holdout)
    holdout = sample.filter(is_holdout)
    positive_rate = (seed_set["label"].to_numpy().sum() + 1) / (len(seed_set) + 2)

    train_sets, labelled_keys = [seed_set] * len(VIEWS), labelled.select("key")
    model = _fit(train_sets, holdout, positive_rate, settings)
    for _ in range(settings.n_rounds):
        schema = ", ".join(["key long", *(f"{view} double" for view in VIEWS)])
        predictions = map_chunks(
            views, partial(_predict_log_odds, model), schema
        ).distinct()
        predictions = checkpoint(predictions.join(labelled_keys, "key", "anti"))
        pseudo_labels = checkpoint(
            _select_pseudo_labels(predictions, positive_rate, settings)
        )
        new_examples, labelled_keys = _collect_features(
            views, pseudo_labels
        ), labelled_keys.union(pseudo_labels.select("key"))
        teachers = new_examples["teacher"].to_numpy()
        train_sets = [
            pa.concat_batches(
                [
                    train_set,
                    new_examples.filter(teachers != student).drop_columns("teacher"),
                ]
            )
            for student, train_set in enumerate(train_sets)
        ]
        model = _fit(train_sets, holdout, positive_rate, settings)
    return model._replace(
        n_received=[len(train_set) - len(seed_set) for train_set in train_sets]
    )


def _get_target_labels(labels: DataFrame, target: str) -> DataFrame:
    mean = F.avg(F.col(target).cast("double"))
    majority_labels = labels.groupBy("doc_id").agg(
        F.when(mean != 0.5, mean > 0.5).alias("label")
    )
    return majority_labels.dropna().selectExpr("doc_id", "int(label) AS label")


def _collect_features(views: DataFrame, selected_keys: DataFrame) -> pa.RecordBatch:
    """Collect the features for a bounded set of keys, in deterministic order."""
    features = (
        views.drop("doc_id")
        .join(F.broadcast(selected_keys), "key")
        .distinct()
        .toArrow()
    )
    features = features.sort_by([(name, "ascending") for name in selected_keys.columns])
    return pa.record_batch(
        {name: features[name].combine_chunks() for name in features.column_names}
    )


def _predict_log_odds(model: CoTrainedModel, views: pa.RecordBatch) -> list:
    return [views["key"], *model.log_odds(views).T]


def _select_pseudo_labels(
    predictions: DataFrame, positive_rate: float, settings: CoTrainingConfig
) -> DataFrame:
    """Return ``key``, ``label`` and ``teacher`` for each view's most confident predictions."""
    min_margin = log(settings.confidence / (1 - settings.confidence))
    selections = []
    for teacher, view in enumerate(VIEWS):
        for label, class_prior in ((1, positive_rate), (0, 1 - positive_rate)):
            margin = F.col(view) * (2 * label - 1)
            ranked = predictions.filter(margin >= min_margin).orderBy(
                margin.desc(), "key"
            )
            selected = ranked.limit(ceil(class_prior * settings.per_round))
            selections.append(
                selected.selectExpr("key", f"{label} AS label", f"{teacher} AS teacher")
            )
    return reduce(DataFrame.union, selections)


def _fit(
    train_sets: list[pa.RecordBatch],
    holdout: pa.RecordBatch,
    positive_rate: float,
    settings: CoTrainingConfig,
) -> CoTrainedModel:
    """Fit a classifier per view, then calibrate and ensemble them on held-out true labels.

    With a small holdout set, the ensemble weights stay near a prior that treats the two views as
    conditionally independent.
    """
    holdout_labels = holdout["label"].to_numpy()
    classifiers = []
    for view, train_set in zip(VIEWS, train_sets, strict=True):
        classifier = Classifier.fit(
            train_set[view], train_set["label"].to_numpy(), settings.n_features
        )
        classifiers.append(classifier.calibrated(holdout[view], holdout_labels))
    model = CoTrainedModel(
        classifiers, np.array([1, 1, -log(positive_rate / (1 - positive_rate))]), []
    )
    return model._replace(
        blend=fit_logistic_regression(
            model.log_odds(holdout), holdout_labels, model.blend
        )
    )
