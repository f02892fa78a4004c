"""A common interface for logistic regression, linear SVM and decision tree on unscaled samples.

``predict`` replaces a sample's feature columns with its ``prediction`` and the model's scores.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortflow.learning.linear import score_models
from cohortflow.learning.regularised import LOG_LOSS, SQUARED_HINGE, Loss, fit_linear
from cohortflow.learning.tree import DecisionTree
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.sources.models import LinearModels, load_models, save_models

LINEAR_LOSSES = {"logistic_regression": LOG_LOSS, "linear_svm": SQUARED_HINGE}
CLASSIFIERS = (*LINEAR_LOSSES, "decision_tree")


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model with an intercept, saved in a format the scoring and ROC jobs can load."""

    model: LinearModels

    @classmethod
    def fit(
        cls, training: DataFrame, num_features: int, loss: Loss
    ) -> "LinearClassifier":
        """Minimise the summed loss plus half the squared L2 norm of the weights."""
        return cls(fit_linear(training, [loss], num_features))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearClassifier":
        """Load a saved classifier."""
        return cls(load_models(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to ``path``, overwriting any existing model."""
        save_models(self.model, path)

    def predict(self, samples: DataFrame) -> DataFrame:
        """Return each sample's ``margin``, its sigmoid as ``probability``, and ``prediction``."""
        return score_models(samples, self.model).drop("model_id")


def fit_classifier(
    name: str, training: DataFrame, num_features: int = FEATURE_WIDTH
) -> LinearClassifier | DecisionTree:
    """Fit one of :data:`CLASSIFIERS`. The samples are scanned more than once."""
    if name not in CLASSIFIERS:
        raise ValueError(f"unknown classifier {name!r}; choose from {CLASSIFIERS}")
    if name in LINEAR_LOSSES:
        return LinearClassifier.fit(training, num_features, LINEAR_LOSSES[name])
    return DecisionTree.fit(training)
