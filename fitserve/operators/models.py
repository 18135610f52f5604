"""Model stages, estimator presets and the fit / score / save steps.

Everything is MLlib: trees and linear solvers aggregate their statistics on the
executors, and only fitted parameters (labels, coefficients, scale factors,
trees) come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, StringIndexerModel, \
    VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from fitserve.operators.forest import ForestGrower

FEATURES_COL = "features"
SCALED_COL = "scaledFeatures"
LABEL_INDEX_COL = "label"
PREDICTED_CLASS_COL = "predicted_class"

# Training presets: estimator parameters of each named algorithm.
REGRESSOR_PRESETS = {
    # least squares with intercept, no penalty
    "lr": {"maxIter": 200, "regParam": 0.0},
    # the default strength regressor
    "rf": {"numTrees": 300, "maxDepth": 12, "subsamplingRate": 0.8, "seed": 42},
    # boosted trees, the preset in use
    "gbt": {"maxIter": 400, "stepSize": 0.03, "maxDepth": 4, "subsamplingRate": 0.8,
            "maxBins": 64, "seed": 42},
    # boosted trees, the alternative: deeper, fewer rounds
    "gbt_alt": {"maxIter": 200, "stepSize": 0.05, "maxDepth": 6, "subsamplingRate": 0.8,
                "seed": 42},
}
CLASSIFIER_PRESETS = {
    # multinomial logistic regression, no penalty
    "lr": {"maxIter": 200, "regParam": 0.0, "family": "multinomial"},
    # the default strength-class forest
    "rf": {"numTrees": 100, "maxDepth": 10, "subsamplingRate": 1.0, "seed": 42},
}
# The article popularity forest.
NEWS_FOREST_PRESET = {"numTrees": 100, "maxDepth": 10, "seed": 42}

_REGRESSORS = {"lr": LinearRegression, "rf": RandomForestRegressor, "gbt": GBTRegressor,
               "gbt_alt": GBTRegressor}
_CLASSIFIERS = {"lr": LogisticRegression, "rf": RandomForestClassifier}


def estimator(task: str, algorithm: str, label_col: str, features_col: str = FEATURES_COL,
              **overrides):
    """The preset estimator for ``task`` ('regression' / 'classification') and ``algorithm``.

    Unknown names fail. ``overrides`` replace preset parameters.
    """
    if task == "regression":
        table, presets = _REGRESSORS, REGRESSOR_PRESETS
    elif task == "classification":
        table, presets = _CLASSIFIERS, CLASSIFIER_PRESETS
    else:
        raise ValueError(f"unknown task: {task!r}")
    if algorithm not in table:
        raise ValueError(f"unknown {task} algorithm: {algorithm!r}; known: {', '.join(table)}")
    params = {**presets[algorithm], **overrides}
    est = table[algorithm](featuresCol=features_col, labelCol=label_col, **params)
    return tree_execution(est)


def tree_execution(est):
    """Execution settings of tree learners; they change how trees are grown, not which.

    Forests cache each instance's node id instead of shipping the growing trees to the
    executors on every pass (deep forests train about a third faster). Boosting grows one
    shallow tree at a time, in which finding a node costs less than caching it. The cache
    and boosting state are checkpointed every 10 passes to the shared checkpoint
    folder so lineage stays short and a lost executor is recovered from there.
    """
    if est.hasParam("cacheNodeIds"):
        est.setCacheNodeIds(est.hasParam("numTrees"))
    if est.hasParam("maxMemoryInMB"):
        # Split statistics a task may hold: small enough for many tasks in one heap.
        est.setMaxMemoryInMB(64)
    if est.hasParam("checkpointInterval"):
        est.setCheckpointInterval(10)
    return est


def assembler(features: Sequence[str], invalid: str = "keep",
              out: str = FEATURES_COL) -> VectorAssembler:
    """Pack ordered feature columns into one vector. ``keep`` turns null into NaN,
    ``error`` fails on a null."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid=invalid)


def scaler(inp: str = FEATURES_COL, out: str = SCALED_COL) -> StandardScaler:
    """Divide by the sample standard deviation without centring; a constant feature becomes 0."""
    return StandardScaler(inputCol=inp, outputCol=out, withMean=False, withStd=True)


def index_labels(df: DataFrame, col: str, out: str = LABEL_INDEX_COL) -> StringIndexerModel:
    """Label dictionary: most frequent class first, ties by name; unseen or null values
    get index len(labels)."""
    return StringIndexer(inputCol=col, outputCol=out, handleInvalid="keep",
                         stringOrderType="frequencyDesc").fit(df)


def decode_labels(labels: Sequence[str], inp: str = "prediction",
                  out: str = PREDICTED_CLASS_COL) -> IndexToString:
    """Turn a label index back into its class name; an index out of range fails."""
    return IndexToString(inputCol=inp, outputCol=out, labels=list(labels))


def fit(stages: Sequence, train: DataFrame) -> PipelineModel:
    """Fit the stages in order on the training rows."""
    forests = (RandomForestRegressor, RandomForestClassifier)
    return Pipeline(stages=[ForestGrower(stage) if isinstance(stage, forests) else stage
                            for stage in stages]).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append the model's outputs (prediction; classifiers add probability and class)."""
    return model.transform(df)


def pipeline_features(model: PipelineModel) -> list[str]:
    """The ordered input features of a fitted pipeline (from its assembler)."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("pipeline has no feature assembler")


def pipeline_labels(model: PipelineModel) -> list[str] | None:
    """The label dictionary stored in a fitted pipeline, if it has one."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
        if isinstance(stage, IndexToString):
            return list(stage.getLabels())
    return None


def has_decoder(model: PipelineModel) -> bool:
    """True when the pipeline turns predicted indexes into class names."""
    return any(isinstance(s, IndexToString) for s in model.stages)


def save_model(model: PipelineModel, path: str) -> str:
    """Store a fitted pipeline at ``path``, replacing an earlier one."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a fitted pipeline once; the caller reuses it for every batch."""
    return PipelineModel.load(path)
