"""The fraud classifier as an MLlib pipeline, its stages and its evaluator.

Stages, in order: project the seven inputs (``KeepFeatures``), rank-encode
the type (``StringIndexer``, alphabetical, fitted once and saved with the
model), derive the sender and receiver balance errors from those inputs,
assemble the feature vector (a missing input is NaN), replace NaN by a
sentinel the trees can split on, weight positive rows, and fit boosted trees.

The balance errors are off by default.  The strongest fraud signal is a
sender drained exactly (amount equal to the old balance); that is a diagonal
in the raw inputs, which axis-aligned, first-order MLlib trees fitted on a
few dozen frauds do not find, while on the balance error it is one split.  Every stage is saved with the
model, so a loaded model scores a row exactly as the one in memory did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore import config
from txscore.functions import metrics as M
from txscore.operators import features as feat

# Columns that travel with the inputs through the model when present.
CARRIED = ("id", "row_key", "request_id", "txn_id", config.LABEL, "fold", "origin")
# A value below any real amount or balance, standing for a missing input inside the trees.
MISSING_SENTINEL = -1.0e15


def vector_inputs(features: Sequence[str] = config.FEATURES) -> list[str]:
    """The vector's columns for these inputs, in order; an input the model doesn't know fails."""
    if unknown := [f for f in features if f not in config.FEATURES]:
        raise ValueError(f"unknown features: {unknown}")
    if not features:
        raise ValueError("a model needs at least one feature")
    return ["type_index" if f == "type" else f for f in features]


class KeepFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Project the model inputs in their fixed order; a missing input fails the job."""

    features = Param(Params._dummy(), "features", "model inputs, in order", typeConverter=TypeConverters.toListString)
    carried = Param(Params._dummy(), "carried", "columns kept when present", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, features=None, carried=None):
        super().__init__()
        self._setDefault(features=list(config.FEATURES), carried=list(CARRIED))
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feats = self.getOrDefault(self.features)
        missing = [c for c in feats if c not in dataset.columns]
        if missing:
            raise ValueError(f"model input columns missing: {missing}")
        carried = [c for c in self.getOrDefault(self.carried) if c in dataset.columns and c not in feats]
        return dataset.select(*carried, *feats)


class BalanceErrorDest(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Optional stage: mask stuck receiver balances with -1 and add errorBalanceDest."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return feat.balance_error_dest(dataset)


class BalanceErrorOrig(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Optional stage: blank stuck sender balances and add errorBalanceOrig."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return feat.balance_error_orig(dataset)


class MissingAsSentinel(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Copy a feature vector with NaN (missing) replaced by a sentinel; MLlib trees reject NaN."""

    sentinel = Param(Params._dummy(), "sentinel", "value standing for a missing input",
                     typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, sentinel=MISSING_SENTINEL):
        super().__init__()
        self._setDefault(sentinel=MISSING_SENTINEL)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = float(self.getOrDefault(self.sentinel))
        values = vector_to_array(F.col(self.getInputCol()))
        filled = F.transform(values, lambda x: F.when(F.isnan(x), F.lit(s)).otherwise(x))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(filled))


class PositiveWeight(Transformer, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Row weight: ``posWeight`` for positive rows, 1 otherwise (and 1 when no label is present)."""

    posWeight = Param(Params._dummy(), "posWeight", "weight of positive rows", typeConverter=TypeConverters.toFloat)
    weightCol = Param(Params._dummy(), "weightCol", "output weight column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, labelCol=config.LABEL, weightCol="weight", posWeight=1.0):
        super().__init__()
        self._setDefault(labelCol=config.LABEL, weightCol="weight", posWeight=1.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w = float(self.getOrDefault(self.posWeight))
        label = self.getLabelCol()
        if label in dataset.columns:
            weight = F.when(F.col(label) == 1, F.lit(w)).otherwise(F.lit(1.0))
        else:
            weight = F.lit(1.0)
        return dataset.withColumn(self.getOrDefault(self.weightCol), weight)


class PositiveF1Evaluator(Evaluator, HasLabelCol):
    """F1 of the positive class, predicting fraud when P(fraud) > threshold strictly; 0 when undefined.

    MLlib's multiclass 'f1' is class-weighted and ``fMeasureByLabel`` fails
    without positive rows, so neither fits the search's score.
    """

    probabilityCol = Param(Params._dummy(), "probabilityCol", "probability vector column",
                           typeConverter=TypeConverters.toString)
    threshold = Param(Params._dummy(), "threshold", "decision threshold", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, labelCol=config.LABEL, probabilityCol="probability", threshold=config.THRESHOLD):
        super().__init__()
        self._setDefault(labelCol=config.LABEL, probabilityCol="probability", threshold=config.THRESHOLD)
        self._set(**self._input_kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        p = vector_to_array(F.col(self.getOrDefault(self.probabilityCol)))[1]
        pred = M.predicted(p, float(self.getOrDefault(self.threshold)))
        row = dataset.agg(*M.confusion_aggs(pred, F.col(self.getLabelCol()))).first()
        den = 2 * row.tp + row.fp + row.fn
        return 0.0 if den == 0 else 2.0 * row.tp / den

    def isLargerBetter(self) -> bool:
        return True


def build_pipeline(max_depth: int = 3, pos_weight: float = 1.0, n_rounds: int = config.N_ROUNDS,
                   step_size: float = config.STEP_SIZE, seed: int = config.SEED,
                   balance_features: bool = False, unseen_types: str = "error",
                   features: Sequence[str] = config.FEATURES) -> tuple[Pipeline, GBTClassifier, PositiveWeight]:
    """The unfitted classifier pipeline, plus its tree and weighting stages for grid building.

    ``features`` are the inputs it reads, in vector order.  A type that training never saw fails scoring, or
    gets a code of its own with ``unseen_types="keep"``.
    """
    inputs = vector_inputs(features)
    extra: list[Transformer] = []
    if balance_features:
        extra = [BalanceErrorOrig(), BalanceErrorDest()]
        inputs += ["errorBalanceOrig", "errorBalanceDest"]
    weigh = PositiveWeight(posWeight=float(pos_weight))
    gbt = GBTClassifier(featuresCol="model_features", labelCol=config.LABEL, weightCol="weight",
                        maxDepth=max_depth, maxIter=n_rounds, stepSize=step_size, seed=seed,
                        lossType="logistic", checkpointInterval=10)
    encode = StringIndexer(inputCol="type", outputCol="type_index", stringOrderType="alphabetAsc", handleInvalid=unseen_types)
    stages = [
        KeepFeatures(features=list(features)),
        *([encode] if "type" in features else []),
        *extra,
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"),
        MissingAsSentinel(inputCol="features", outputCol="model_features"),
        weigh,
        gbt,
    ]
    return Pipeline(stages=stages), gbt, weigh


def build_encoder() -> Pipeline:
    """The feature part of the model alone: inputs, fitted type encoding and the raw feature vector."""
    return Pipeline(stages=[
        KeepFeatures(),
        StringIndexer(inputCol="type", outputCol="type_index", stringOrderType="alphabetAsc", handleInvalid="error"),
        VectorAssembler(inputCols=vector_inputs(), outputCol="features", handleInvalid="keep"),
    ])


def fraud_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows with ``probability``: the model's positive-class probability, a plain double.

    Scoring is row by row inside each task (no shuffle), so a row scores the
    same alone as in any batch.
    """
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array(F.col("probability"))[1])


def carrying(model: PipelineModel, extra: list[str]) -> PipelineModel:
    """The same fitted model, with ``extra`` columns kept through its input projection."""
    stages = list(model.stages)
    for i, stage in enumerate(stages):
        if isinstance(stage, KeepFeatures):
            carried = list(stage.getOrDefault(stage.carried)) + list(extra)
            stages[i] = stage.copy({stage.carried: carried})
    return PipelineModel(stages)


def feature_names(model: PipelineModel) -> list[str]:
    """The classifier's input features, in vector order."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("model has no feature assembler")


def type_labels(model: PipelineModel) -> list[str]:
    """The type values the model was fitted on, in code order (code = position).

    A model that doesn't read the type was fitted on the kept types too.
    """
    for stage in model.stages:
        if hasattr(stage, "labelsArray") and stage.getOrDefault("inputCol") == "type":
            return list(stage.labelsArray[0])
    return sorted(config.KEPT_TYPES)
