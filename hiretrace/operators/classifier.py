"""Train, save and apply a classifier over token arrays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.sources.scratch import materialize, new_scratch_path
from hiretrace.sources.sinks import replacing

# Feature hashing fixes the number of weights per class, regardless of vocabulary size.
FEATURES = 2**14
MAX_CLASSES = 100
# Floating-point sums across partitions vary slightly between runs; rounding masks the noise.
_DECIMALS = 4


@dataclass(frozen=True)
class TokenClassifier:
    """Logistic regression that predicts a string ``label`` from a ``tokens`` array.

    With fewer than two classes, training is skipped and ``model`` is None.
    """

    classes: list[str]
    model: LogisticRegressionModel | None

    @classmethod
    def train(cls, examples: DataFrame) -> TokenClassifier:
        """Fit a classifier, collapsing duplicate examples into one row weighted by their count."""
        weighted = materialize(examples.groupBy("tokens", "label").count(), "examples")
        labels = weighted.select("label").distinct().take(MAX_CLASSES + 1)
        if len(labels) > MAX_CLASSES:
            raise ValueError(
                f"the examples have more than {MAX_CLASSES} different labels"
            )
        classes = sorted(row.label for row in labels)
        if len(classes) < 2:
            return cls(classes, None)
        class_idx = F.array_position(F.lit(classes), F.col("label")) - 1
        estimator = LogisticRegression(
            weightCol="count",
            regParam=1e-3,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        model = estimator.fit(_with_features(weighted.withColumn("label", class_idx)))
        # Save and reload the model to drop its training summary. The summary references the
        # session, which cannot be serialized for tasks once it has observed any metric.
        path = new_scratch_path(examples.sparkSession, "model")
        model.save(path)
        return cls(classes, LogisticRegressionModel.load(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenClassifier:
        """Load a classifier written by :meth:`save`."""
        classes = spark.read.parquet(f"{path}/classes").first().classes
        return cls(
            classes,
            LogisticRegressionModel.load(f"{path}/model") if classes[1:] else None,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier, overwriting any existing one at ``path``."""
        with replacing(spark, path) as staging_path:
            classes = spark.range(1, numPartitions=1).select(
                self._class_names().alias("classes")
            )
            classes.write.parquet(f"{staging_path}/classes")
            if self.model:
                self.model.save(f"{staging_path}/model")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``label`` (null if there are no classes) and its ``confidence``."""
        scored = self._with_chances(df).withColumn("confidence", F.array_max("chances"))
        best_position = F.array_position("chances", F.col("confidence")).cast("int")
        labelled = scored.withColumn(
            "label", F.try_element_at(self._class_names(), best_position)
        )
        return labelled.drop("chances").fillna({"confidence": 0.0})

    def score(self, df: DataFrame, label: str) -> DataFrame:
        """Add the probability of ``label`` as ``chance``, or 0 if it was not seen in training."""
        if label not in self.classes:
            return df.withColumn("chance", F.lit(0.0))
        probability = F.get("chances", self.classes.index(label))
        return self._with_chances(df).withColumn("chance", probability).drop("chances")

    def _class_names(self) -> Column:
        return F.lit(self.classes).cast("array<string>")

    def _with_chances(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            return df.withColumn(
                "chances", F.array_repeat(F.lit(1.0), len(self.classes))
            )
        scored = self.model.transform(_with_features(df))
        probs = F.transform(
            vector_to_array("probability"), lambda p: F.round(p, _DECIMALS)
        )
        return scored.select(*df.columns, probs.alias("chances"))


def _with_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True
    )
    return hasher.transform(df)
