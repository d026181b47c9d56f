"""The thirteen classifiers under comparison, each built as a pipeline over named feature columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.missing import all_finite
from tipoff.ml.adaboost import AdaBoost
from tipoff.ml.boosting import BoostedTrees
from tipoff.ml.forest import Forest
from tipoff.ml.kernel_svm import KernelSVC
from tipoff.ml.linear import LinearDiscriminant
from tipoff.ml.logistic import Logistic, TunedLogistic
from tipoff.ml.neighbours import NearestNeighbours
from tipoff.ml.nu_svm import NuSVC
from tipoff.ml.perceptron import Perceptron
from tipoff.ml.stages import PROBABILITY, positive_probability
from tipoff.ml.standardiser import feature_stages
from tipoff.operators.ordering import ORDINAL
from tipoff.schemas import LABEL, ROW_NO, SIDES
from tipoff.sources.scratch import materialize

DEFAULT_SEED = 0

ESTIMATORS: dict[str, Callable[[], Estimator]] = {
    "extra_tree": partial(Forest, sampleFeatures=True, randomThresholds=True),
    "decision_tree": Forest,
    "mlp": partial(Perceptron, hiddenUnits=100, maxIter=200),
    "knn": partial(NearestNeighbours, k=5),
    "adaboost": partial(AdaBoost, maxIter=50),
    "bagging": partial(Forest, numTrees=10, bootstrap=True),
    "random_forest": partial(Forest, numTrees=100, bootstrap=True, sampleFeatures=True),
    "linear_discriminant": LinearDiscriminant,
    "logistic": partial(Logistic, strength=1.0),
    "logistic_cv": TunedLogistic,
    "nu_svc": partial(NuSVC, nu=0.5),
    "svc": partial(KernelSVC, strength=1.0),
    "boosted_trees": partial(BoostedTrees, maxIter=100, maxDepth=6, stepSize=0.3),
}
CLASSIFIER_NAMES = tuple(ESTIMATORS)
# These need an upstream scaler stage. Linear models scale internally; trees need no scaling.
_NEEDS_SCALER = ("mlp", "knn", "nu_svc", "svc")
_TEAM_IDS = {key for side in SIDES for key in (side.team_key, side.box_score_key)}


@dataclass(frozen=True)
class Classifier:
    """Configuration for fitting one of the classifiers in ``CLASSIFIER_NAMES``.

    Training data must include the label, ``row_no`` and ``ordinal`` as well as the features.
    """

    name: str
    seed: int = DEFAULT_SEED
    standardise: bool = True

    def __post_init__(self) -> None:
        if self.name not in ESTIMATORS:
            raise ValueError(
                f"Unknown classifier {self.name!r}; choose from {CLASSIFIER_NAMES}"
            )

    def estimator(self, features: Sequence[str]) -> Estimator:
        """Build the estimator stage for vectors assembled from ``features``."""
        estimator = ESTIMATORS[self.name]()
        params = {
            "labelCol": LABEL,
            "idCol": ROW_NO,
            "orderCol": ORDINAL,
            "seed": self.seed,
            "standardization": self.standardise,
            "groupFeatures": [
                index for index, name in enumerate(features) if name in _TEAM_IDS
            ],
        }
        for name in filter(estimator.hasParam, params):
            estimator.set(estimator.getParam(name), params[name])
        return estimator

    def pipeline(self, features: Sequence[str]) -> Pipeline:
        """Build an unfitted pipeline of feature assembler, optional scaler and estimator."""
        use_scaler = self.standardise and self.name in _NEEDS_SCALER
        return Pipeline(
            stages=[*feature_stages(features, use_scaler), self.estimator(features)]
        )

    def fit(self, df: DataFrame, features: Sequence[str]) -> PipelineModel:
        """Fit a new model on the ``features`` columns of ``df``."""
        return self.pipeline(features).fit(df)


def model_features(model: PipelineModel) -> list[str]:
    """Return a fitted pipeline's input feature columns, in order."""
    return model.stages[0].getInputCols()


def predict(model: PipelineModel, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Score ``df`` and return ``keep_cols`` plus ``probability``. Features must be finite."""
    return model.transform(df).select(
        *keep_cols, positive_probability().alias(PROBABILITY)
    )


def predict_or_null(
    model: PipelineModel, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Run ``predict`` on rows without ``row_no``, returning null for null or non-finite features."""
    df = materialize(df.withColumn(ROW_NO, F.monotonically_increasing_id()))
    can_score = all_finite(model_features(model))
    unscored_df = df.filter(~can_score).select(*keep_cols, F.lit(None).cast("double"))
    return predict(model, df.filter(can_score), keep_cols).union(unscored_df)


def feature_importances(model: PipelineModel) -> dict[str, float] | None:
    """Return importances by feature name, or None if the model type does not provide them.

    Trees report impurity decrease, linear models absolute standardised weights. Importances sum
    to 1, unless the model uses no features.
    """
    importances = getattr(model.stages[-1], "featureImportances", None)
    if importances is None:
        return None
    return dict(zip(model_features(model), importances.toArray().tolist()))
