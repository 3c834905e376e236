"""How likely a flight is to arrive late, from what is known before it leaves."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_MINUTES = 15
#: Values a flight is judged by; each is a category of its own, so an unseen one weighs nothing.
FEATURES = ("carrier_code", "origin", "dest", "month_of_year", "day_of_week", "dep_hour_planned")
#: Places for the categories. Two that share one are told apart by the other features only.
PLACES = 1 << 14
#: Flights' worth of doubt about each category: with few flights its weight stays near 0.
DOUBT = 10.0


def with_features(fact: DataFrame) -> DataFrame:
    """Add the features that ``fact`` lacks, from the planned date and time alone."""
    return fact.withColumns(
        {
            "month_of_year": F.month("flight_date").cast("string"),
            "day_of_week": F.dayofweek("flight_date").cast("string"),
            "dep_hour_planned": F.floor(F.col("scheduled_dep_time") / 100).cast("string"),
        }
    )


def train(fact: DataFrame, cutoff: str, location: str) -> None:
    """Learn from the flights before ``cutoff`` whose arrival delay is known, and store the model at ``location``.

    Two flights of which nothing is known, one late and one not, are added, so the model also stands when there
    are no others.
    """
    known = with_features(fact.where((F.col("flight_date") < F.lit(cutoff).cast("date")) & F.col("arr_delay").isNotNull()))
    seen = known.select(*FEATURES, (F.col("arr_delay") > LATE_MINUTES).cast("double").alias("late"))
    unknown = fact.sparkSession.range(2).select(*(F.lit(None).cast("string").alias(f) for f in FEATURES), F.col("id").cast("double").alias("late"))
    rows = seen.unionByName(unknown)
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=PLACES)
    model = LogisticRegression(labelCol="late", maxIter=50, standardization=False, regParam=DOUBT / rows.count())
    Pipeline(stages=[hasher, model]).fit(rows).save(location)


def score(fact: DataFrame, cutoff: str, location: str) -> DataFrame:
    """Each flight from ``cutoff`` on with the stored model's probability that it arrives late."""
    later = with_features(fact.where(F.col("flight_date") >= F.lit(cutoff).cast("date")))
    return PipelineModel.load(location).transform(later).select(
        "carrier_code",
        "origin",
        "dest",
        "flight_date",
        "scheduled_dep_time",
        (F.col("arr_delay") > LATE_MINUTES).alias("is_late"),
        vector_to_array("probability")[1].alias("late_probability"),
    )
