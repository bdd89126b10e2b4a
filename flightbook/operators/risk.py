"""Customer-cancellation risk: learn from settled bookings, score the open ones.

Features are built per booking with joins and partial aggregations (seat
rows are reduced to one row per booking first); the model is MLlib's
logistic regression, trained on the executors.  Past bookings -- those whose
flight departed before ``as_of`` -- are labelled 1 when the customer
cancelled them; airline cancellations are left out of training because the
customer did not choose them.  Active bookings on future flights are scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.operators.transitions import checkpointed

# Only what is known when the booking is made: a cancellation later releases the seats and
# rewrites the stored total, so occupancy and totals would leak the outcome.
FEATURES = ["lead_h", "quantity", "seat_rows", "is_guest", "dep_dow", "dep_hour", "book_hour", "economy_price",
            "business_share"]
# Share of settled bookings held out to measure the model.
HOLDOUT_PERCENT = 20


def booking_features(bookings: DataFrame, flights: DataFrame, booked_seats: DataFrame, seats: DataFrame) -> DataFrame:
    rows = booked_seats.groupBy("booking_id").agg(F.count(F.lit(1)).alias("seat_rows"))
    business = (booked_seats.join(seats.select("plane_id", "seat_row", "seat_col", "seat_class"),
                                  ["plane_id", "seat_row", "seat_col"])
                .groupBy("booking_id").agg(F.avg((F.col("seat_class") == "Business").cast("double"))
                                           .alias("business_share")))
    f = flights.select("flight_id", "departure_ts", "economy_price")
    x = (bookings.join(f, "flight_id").join(rows, "booking_id", "left").join(business, "booking_id", "left"))
    lead = F.timestamp_diff("MINUTE", F.col("booked_ts"), F.col("departure_ts")) / 60.0
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("double")
    return x.select(
        "booking_id", "flight_id", "status", "departure_ts",
        lead.alias("lead_h"), qty.alias("quantity"),
        F.coalesce("seat_rows", F.lit(0)).cast("double").alias("seat_rows"),
        F.col("client_email").isNull().cast("double").alias("is_guest"),
        F.dayofweek("departure_ts").cast("double").alias("dep_dow"),
        F.hour("departure_ts").cast("double").alias("dep_hour"),
        F.hour("booked_ts").cast("double").alias("book_hour"),
        F.col("economy_price"), F.coalesce("business_share", F.lit(0.0)).alias("business_share"))


@dataclass
class RiskModel:
    model: PipelineModel
    holdout_auc: float
    holdout_rows: int
    base_rate: float


def train_risk_model(features: DataFrame, as_of: datetime) -> RiskModel:
    past = (features.where((F.col("departure_ts") < F.lit(as_of)) & (F.col("status") != "systemcancellation"))
            .withColumn("label", (F.col("status") == "customercancellation").cast("double"))
            .withColumn("holdout", (F.abs(F.xxhash64("booking_id")) % 100) < HOLDOUT_PERCENT))
    past = past.na.fill(0.0, subset=FEATURES).persist()
    train, test = past.where(~F.col("holdout")), past.where(F.col("holdout"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    stats = test.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    past.unpersist()
    return RiskModel(model, float(auc), int(stats["n"]), float(stats["rate"] or 0.0))


def score_open_bookings(model: RiskModel, features: DataFrame, as_of: datetime) -> DataFrame:
    """Active bookings on flights departing after ``as_of`` with their cancellation probability."""
    open_ = (features.where((F.col("status") == "active") & (F.col("departure_ts") > F.lit(as_of)))
             .na.fill(0.0, subset=FEATURES))
    scored = model.model.transform(open_)
    return scored.select("booking_id", "flight_id",
                         vector_to_array("probability")[1].alias("cancel_probability"))


def cancellation_risk_model(bookings: DataFrame, flights: DataFrame, booked_seats: DataFrame, seats: DataFrame,
                            as_of: datetime) -> tuple[DataFrame, RiskModel]:
    feats = checkpointed(booking_features(bookings, flights, booked_seats, seats))
    model = train_risk_model(feats, as_of)
    return score_open_bookings(model, feats, as_of), model
