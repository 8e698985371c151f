"""Learned predictions over enriched incidents, with Spark MLlib.

Each model trains on incidents before a cut-off date and scores those on or
after it, using only what is known when the call comes in: call type,
severity, borough, dispatch area, hour, weekday and the special-event flag.
Features are indexed and one-hot encoded inside one ``Pipeline``; unseen
categories at scoring time map to a reserved index instead of failing.
Training and scoring are distributed; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.plans.reports import VALIDITY_FLAGS

CUTOFF = "2025-11-01"

CALL_TIME_FEATURES = [
    "initial_call_type",
    "initial_severity_level_code",
    "borough",
    "incident_dispatch_area",
    "hour_of_incident",
    "day_of_week_of_incident",
    "special_event_indicator",
]


def split_by_time(e: DataFrame, cutoff: str = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(training, test): incidents before ``cutoff`` and on or after it; NULL times left out."""
    t = F.col("incident_datetime")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return e.where(t.isNotNull() & (t < cut)), e.where(t.isNotNull() & (t >= cut))


def _categorical(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(
        "*", *[F.coalesce(F.col(f).cast("string"), F.lit("<null>")).alias(f"_f_{f}") for f in features]
    )


def _encoders(features: list[str]) -> list:
    stages = []
    for f in features:
        stages.append(StringIndexer(inputCol=f"_f_{f}", outputCol=f"_i_{f}", handleInvalid="keep"))
    stages.append(
        OneHotEncoder(
            inputCols=[f"_i_{f}" for f in features], outputCols=[f"_v_{f}" for f in features], handleInvalid="keep"
        )
    )
    stages.append(VectorAssembler(inputCols=[f"_v_{f}" for f in features], outputCol="features"))
    return stages


def predict_response_seconds(e: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Predicted incident response seconds for valid test incidents.

    A linear model on the one-hot call-time features fitted with the Huber
    loss, which behaves like absolute error for the long right tail of
    response times (a few very slow responses do not pull every prediction
    up) while staying smooth enough for L-BFGS.
    """
    rows = e.where(
        F.col(VALIDITY_FLAGS[0]).eqNullSafe("Y")
        & F.col(VALIDITY_FLAGS[1]).eqNullSafe("Y")
        & F.col("incident_response_seconds_qy").isNotNull()
    )
    train, test = split_by_time(_categorical(rows, CALL_TIME_FEATURES), cutoff)
    model = Pipeline(
        stages=_encoders(CALL_TIME_FEATURES)
        + [
            LinearRegression(featuresCol="features", labelCol="label", loss="huber", epsilon=1.35, maxIter=100, regParam=0.1)
        ]
    ).fit(train.withColumn("label", F.col("incident_response_seconds_qy").cast("double")))
    return model.transform(test).select("cad_incident_id", F.col("prediction").cast("double").alias("predicted_seconds"))


def _classifier(e: DataFrame, label: F.Column, features: list[str], out: str, cutoff: str, penalty: float = 0.01) -> DataFrame:
    train, test = split_by_time(_categorical(e.withColumn("label", label.cast("double")), features), cutoff)
    model = Pipeline(
        stages=_encoders(features) + [LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=penalty)]
    ).fit(train)
    scored = model.transform(test)
    return scored.select("cad_incident_id", vector_to_array("probability")[1].cast("double").alias(out))


# Place and time add nothing to these in the months before the cut-off.
TRANSPORT_FEATURES = ["initial_call_type", "initial_severity_level_code"]


def transport_probability(e: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Probability that a test incident ends in a hospital transport (logistic regression)."""
    label = F.col("first_to_hosp_datetime").isNotNull()
    return _classifier(e, label, TRANSPORT_FEATURES, "transport_probability", cutoff, penalty=1.0)


RECLASS_FEATURES = [f for f in CALL_TIME_FEATURES if f != "special_event_indicator"]


def reclassification_probability(e: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Probability that a test incident's call type changes after dispatch (logistic regression)."""
    label = ~F.col("initial_call_type").eqNullSafe(F.col("final_call_type"))
    return _classifier(e, label, RECLASS_FEATURES, "reclass_probability", cutoff)
