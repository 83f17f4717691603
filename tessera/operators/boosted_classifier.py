"""Regularised boosted trees as stages of a Spark ML pipeline, saved and loaded with it."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import boosting


class _Columns(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    probabilityCol: Param[str] = Param(Params._dummy(), "probabilityCol", "column for the probability of label 1", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(probabilityCol="probability")


class BoostedClassifier(_Columns, HasMaxIter, HasStepSize, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Boosted trees for 0/1 labels over a vector of features, with L1 and L2 penalties on the leaves.

    A missing feature (NaN) goes the way learned for it.
    """

    maxDepth: Param[int] = Param(Params._dummy(), "maxDepth", "levels of splits in a tree", TypeConverters.toInt)
    maxBins: Param[int] = Param(Params._dummy(), "maxBins", "bins that a feature's values are cut into", TypeConverters.toInt)
    regAlpha: Param[float] = Param(Params._dummy(), "regAlpha", "L1 penalty on leaf weights", TypeConverters.toFloat)
    regLambda: Param[float] = Param(Params._dummy(), "regLambda", "L2 penalty on leaf weights", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction",
                 probabilityCol: str = "probability", maxIter: int = 30, maxDepth: int = 3, stepSize: float = 0.3,
                 maxBins: int = 32, regAlpha: float = 0.0, regLambda: float = 1.0):
        super().__init__()
        self._setDefault(maxIter=30, maxDepth=3, stepSize=0.3, maxBins=32, regAlpha=0.0, regLambda=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> BoostedClassifierModel:
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("double").alias("label"))
        first = rows.first()
        if first is None:
            raise ValueError("there are no rows to learn from")
        names = [f"x{i}" for i in range(len(first["x"]))]
        rows = rows.select("label", *[F.nanvl(F.col("x")[i], F.lit(None)).alias(n) for i, n in enumerate(names)])
        edges = boosting.quantile_edges(rows, names, self.getOrDefault("maxBins"))
        state = rows.select(F.lit(0).alias("model_id"), "label", F.lit(1.0).alias("w"), boosting.bin_column(names, edges).alias("bins"))
        penalties = {0: (self.getOrDefault("regAlpha"), self.getOrDefault("regLambda"))}
        models, _ = boosting.train_family(state, names, edges, penalties, self.getMaxIter(), self.getOrDefault("maxDepth"), self.getStepSize())
        return self._copyValues(BoostedClassifierModel(models[0]))


class BoostedClassifierModel(_Columns, Model, MLReadable, MLWritable):
    """Fitted trees; adds the probability of label 1 and the likelier label to a table."""

    def __init__(self, trees: boosting.BoostedModel):
        super().__init__()
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = vector_to_array(self.getFeaturesCol())
        p = boosting.sigmoid(self.trees.margin(feature=lambda name: F.nanvl(values[int(name[1:])], F.lit(None))))
        out = dataset.withColumn(self.getOrDefault("probabilityCol"), p)
        return out.withColumn(self.getPredictionCol(), (F.col(self.getOrDefault("probabilityCol")) > 0.5).cast("double"))

    def write(self) -> MLWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreesReader()


class _TreesWriter(MLWriter):
    def __init__(self, model: BoostedClassifierModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        boosting.save_trees(self.sparkSession, self.model.trees, f"{path}/trees", self.model.uid)


class _TreesReader(MLReader):
    def load(self, path: str) -> BoostedClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = BoostedClassifierModel(boosting.load_trees(self.sparkSession, f"{path}/trees"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
