"""A lightweight classifier for sparse features that stores its model as a table.

Each feature votes for the label it co-occurs with most often, weighted by the cube of that label's smoothed
relative frequency. Features common to all labels, such as stop words or a background colour, therefore
contribute very little. Training is a single aggregation and needs no limit on vocabulary size.

Examples have a `features` column, an array of (feature string, weight double) with weights from 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    inline_outer,
    lit,
    min_by,
    struct,
    when,
)

from feedmart.operators.joins import broadcast_if_small
from feedmart.sources.tables import VersionedTable

FEATURES_TYPE = "array<struct<feature: string, weight: double>>"

_SMOOTHING = 3
# Votes are summed as scaled integers, so identical examples get identical scores regardless of summation order.
_VOTE_SCALE = 10**12


def _open_votes_table(spark: SparkSession, model_path: str) -> VersionedTable:
    return VersionedTable(
        spark, model_path, "feature string, label string, strength double", ["feature"]
    )


@dataclass(frozen=True)
class VoteClassifier:
    """A trained model. The `votes` row with a null feature holds the most frequent label, used as the fallback."""

    votes: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, model_path: str) -> VoteClassifier:
        """Train on the `features` and `label` columns, and save a new model version to `model_path`."""
        prior_feature = struct(
            lit(None).cast("string").alias("feature"), lit(1.0).alias("weight")
        )
        feature_labels = examples.select(
            "label", inline(concat("features", array(prior_feature)))
        )
        top_label = min_by("label", struct(-col("count"), "label"))
        smoothed_frequency = F.max("count") / (F.sum("count") + _SMOOTHING)
        counts = feature_labels.groupBy("feature", "label").count()
        votes = counts.groupBy("feature").agg(
            top_label.alias("label"), (smoothed_frequency**3).alias("strength")
        )
        _open_votes_table(examples.sparkSession, model_path).replace(votes)
        return cls.load(examples.sparkSession, model_path)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> VoteClassifier:
        """Load the latest model version that `train` saved to `model_path`."""
        votes_table = _open_votes_table(spark, model_path)
        if votes_table.version() is None:
            raise FileNotFoundError(f"no model has been saved in {model_path}")
        return cls(votes_table.read())

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace `features` with the `predicted` label. The other columns must uniquely identify each example."""
        fallback_label = (
            self.votes.filter(col("feature").isNull()).select("label").scalar()
        )
        key_columns = [column for column in examples.columns if column != "features"]
        vote = (col("weight") * col("strength") * _VOTE_SCALE).cast("bigint")
        sort_key = when(col("label").isNotNull(), struct(-col("score"), "label"))
        return (
            examples.select(*key_columns, inline_outer("features"))
            .join(broadcast_if_small(self.votes), "feature", "left")
            .groupBy(*key_columns, "label")
            .agg(F.sum(vote).alias("score"))
            .groupBy(*key_columns)
            .agg(min_by("label", sort_key).alias("predicted"))
            .withColumn("predicted", coalesce("predicted", fallback_label))
        )
