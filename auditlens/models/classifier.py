"""Train and evaluate a binary classifier using a time-based train/test split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.session import cached

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def split(is_before_cutoff: Column) -> Column:
    """Assign labelled rows before the cutoff to the training set and later ones to the test set, as in production."""
    return (
        F.when(F.col("label").isNull(), UNLABELLED)
        .when(is_before_cutoff, TRAIN)
        .otherwise(TEST)
    )


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the `features` vector column. Booleans are cast to 0 or 1, and nulls are filled with 0."""
    numeric_features = (F.zeroifnull(feature.cast("double")) for feature in features)
    return df.withColumn("features", array_to_vector(F.array(*numeric_features)))


@dataclass(frozen=True)
class Scorer:
    """A random forest classifier that falls back to the base rate if a class is missing from the training data."""

    forest: RandomForestClassificationModel | None
    base_rate: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_trees: int = 30, max_depth: int = 6
    ) -> "Scorer":
        """Train a model to predict the binary `label` from `features`."""
        # The forest samples rows by position. Partition and sort by row hash so input order cannot affect the model.
        row_hash = F.xxhash64("features", "label")
        num_partitions = train_df.sparkSession.sparkContext.defaultParallelism
        sorted_df = (
            train_df.select("features", "label")
            .repartition(num_partitions, row_hash)
            .sortWithinPartitions(row_hash)
        )
        with cached(sorted_df) as examples:
            row_count, positive_count = examples.agg(
                F.count("*"), F.count_if(F.col("label") == 1)
            ).first()
            base_rate = (positive_count + 1) / (row_count + 2)
            if positive_count in (0, row_count):
                return cls(None, base_rate)
            estimator = RandomForestClassifier(
                numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=1
            )
            return cls(estimator.fit(examples), base_rate)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted probability that the label is 1."""
        if self.forest is None:
            return df.withColumn("score", F.lit(self.base_rate))
        return self.forest.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def area_under_roc(scored_df: DataFrame) -> float:
    """Return the ROC AUC of `score` against `label`, where 0.5 is random and 1 is perfect."""
    examples = scored_df.select("score", F.col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(examples)
