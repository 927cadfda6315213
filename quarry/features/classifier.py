"""Train, tune, save, reload and score a label classifier.

Logistic regression is tuned over regularisation settings with a seeded
train/validation split; training runs as distributed passes over the training
rows.  The fitted feature formula and the tuned model are saved side by side
under one folder, so scoring needs nothing but that folder and raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, RFormula, RFormulaModel, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sampling import label_splits

REG_PARAMS = (0.0, 0.01, 0.1)


@dataclass
class TrainedClassifier:
    formula: RFormulaModel
    labels: StringIndexerModel
    model: TrainValidationSplitModel

    def save(self, path: str) -> None:
        self.formula.write().overwrite().save(f"{path}/formula")
        self.labels.write().overwrite().save(f"{path}/labels")
        self.model.write().overwrite().save(f"{path}/model")

    @staticmethod
    def load(path: str) -> TrainedClassifier:
        return TrainedClassifier(
            RFormulaModel.load(f"{path}/formula"),
            StringIndexerModel.load(f"{path}/labels"),
            TrainValidationSplitModel.load(f"{path}/model"),
        )

    def score(self, df: DataFrame, keep: list[str], positive: str) -> DataFrame:
        """Predicted label text and probability of ``positive`` for every row."""
        featured = self.formula.transform(df)
        scored = self.model.transform(featured)
        labels = list(self.labels.labels)
        named = IndexToString(inputCol="prediction", outputCol="_predicted", labels=labels).transform(scored)
        return named.select(
            *keep,
            F.col("_predicted").alias("prediction"),
            F.get(vector_to_array("probability"), labels.index(positive)).alias(f"probability_{positive}"),
        )


def train(df: DataFrame, formula: str, label: str, seed: int, train_ratio: float = 0.75) -> TrainedClassifier:
    """Fit the formula, then tune logistic regression on a seeded train/validation split."""
    rformula = RFormula(
        formula=formula, featuresCol="features", labelCol="label", stringIndexerOrderType="frequencyDesc"
    ).fit(df)
    labels = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="frequencyDesc").fit(df)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS)).build()
    tvs = TrainValidationSplit(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol="label"),
        trainRatio=train_ratio,
        seed=seed,
    )
    model = tvs.fit(rformula.transform(df))
    return TrainedClassifier(rformula, labels, model)


def held_out_split(df: DataFrame, weights: list[float], seed: int) -> tuple[DataFrame, DataFrame]:
    """Seeded split into training rows and held-out rows, read from one labelled copy."""
    labelled = label_splits(df, weights, seed, "_part", ["sample_id"])
    return labelled.where("_part = 0").drop("_part"), labelled.where("_part = 1").drop("_part")
