"""The three classifier types and their hyperparameters. Each fits on ``features`` and ``label``."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.models.boosting import fit_boosted_trees
from ledgersift.schema import LABEL


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with an L2 penalty, the interpretable baseline.

    The objective is mean log loss plus ``penalty`` times the sum of squared coefficients.
    ``positive_weight`` is the positive class weight. Values above 1 give rare positives more
    influence, but make the scores overestimate the probability.
    """

    name: ClassVar[str] = "logistic_regression"
    standardise: ClassVar[bool] = True

    penalty: float = 0.005
    tolerance: float = 1e-5
    max_iterations: int = 200
    positive_weight: float = 1.0

    def fit(self, train_df: DataFrame) -> Model:
        weight = F.when(F.col(LABEL) == 1, float(self.positive_weight)).otherwise(1.0)
        # Double the penalty because Spark's L2 term is half the sum of squares.
        return LogisticRegression(
            regParam=2 * self.penalty,
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_iterations,
            weightCol="weight",
        ).fit(train_df.withColumn("weight", weight))


@dataclass(frozen=True)
class DecisionTree:
    """A shallow decision tree whose leaves predict the positive rate of their training accounts."""

    name: ClassVar[str] = "decision_tree"
    standardise: ClassVar[bool] = False

    max_depth: int = 5
    min_leaf: int = 20

    def fit(self, train_df: DataFrame) -> Model:
        # On a 0/1 label, variance picks the same splits as Gini impurity. Spark's classifier would
        # merge sibling leaves with the same majority class: most of them, when positives are rare.
        return DecisionTreeRegressor(
            maxDepth=self.max_depth, minInstancesPerNode=self.min_leaf, seed=0
        ).fit(train_df)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees, the performance baseline."""

    name: ClassVar[str] = "gradient_boosting"
    standardise: ClassVar[bool] = False

    n_trees: int = 30
    max_depth: int = 3
    learning_rate: float = 0.3
    min_leaf: int = 20

    def fit(self, train_df: DataFrame) -> Model:
        return fit_boosted_trees(
            train_df,
            self.n_trees,
            self.max_depth,
            self.learning_rate,
            self.min_leaf,
            seed=0,
        )


Classifier = Logistic | DecisionTree | BoostedTrees
CLASSIFIERS = {cls.name: cls for cls in (Logistic, DecisionTree, BoostedTrees)}
