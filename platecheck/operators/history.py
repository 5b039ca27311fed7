"""What past visits say about the next one: the chance that it goes badly,
and how long a restaurant stays without a poor visit."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POOR_SCORE = 28

#: Visits that the average counts for in a restaurant's or cuisine's record,
#: so that a single bad visit doesn't decide it.
_RESTAURANT_PRIOR = 2
_CUISINE_PRIOR = 100

_RISK_FEATURES = [
    "past_log_score", "past_bad_share", "last_log_score", "first_visit", "log_past_visits",
    "days_since_last", "cuisine_bad_share", "log_value", "value_unknown", "building_age", "age_unknown",
]


def visits_with_history(analysis: DataFrame) -> DataFrame:
    """One row per visit with a score: the restaurant's and building's
    attributes, ``is_bad``, and sums over the restaurant's visits on earlier
    dates.  A restaurant has at most one visit a day, so a window partition
    is bounded by the calendar."""
    visits = (
        analysis.groupBy("camis", "inspection_date")
        .agg(
            F.max("score").alias("score"),
            F.min("cuisine_description").alias("cuisine"),
            F.min("property_value").alias("property_value"),
            F.min("building_age_at_inspection").alias("age"),
        )
        .where(F.col("score").isNotNull())
        .withColumn("is_bad", (F.col("score") >= POOR_SCORE).cast("int"))
        .withColumn("log_score", F.log1p("score"))
    )
    by_date = Window.partitionBy("camis").orderBy("inspection_date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    return visits.select(
        "camis", "inspection_date", "cuisine", "property_value", "age", "is_bad", "log_score",
        F.count(F.lit(1)).over(earlier).alias("past_visits"),
        F.sum("log_score").over(earlier).alias("past_log_scores"),
        F.sum("is_bad").over(earlier).alias("past_bad"),
        F.lag("log_score").over(by_date).alias("last_log_score"),
        F.datediff("inspection_date", F.lag("inspection_date").over(by_date)).alias("days"),
    )


def _smoothed(total: Column, count: Column, average: float, weight: int) -> Column:
    return (F.coalesce(total, F.lit(0)) + weight * average) / (F.coalesce(count, F.lit(0)) + weight)


def _risk_features(visits: DataFrame, past: DataFrame, bad_share: float, log_score: float) -> DataFrame:
    """Numbers for the model.  Cuisines are known by their bad visits in the
    ``past``; one unknown there counts as average."""
    cuisines = past.groupBy("cuisine").agg(F.sum("is_bad").alias("_bad"), F.count(F.lit(1)).alias("_visits"))
    average = F.lit(log_score)
    return visits.join(cuisines, "cuisine", "left").select(
        "camis", "inspection_date", "is_bad",
        _smoothed(F.col("past_log_scores"), F.col("past_visits"), log_score, _RESTAURANT_PRIOR).alias("past_log_score"),
        _smoothed(F.col("past_bad"), F.col("past_visits"), bad_share, _RESTAURANT_PRIOR).alias("past_bad_share"),
        F.coalesce("last_log_score", average).alias("last_log_score"),
        (F.col("past_visits") == 0).cast("double").alias("first_visit"),
        F.log1p("past_visits").alias("log_past_visits"),
        F.log1p(F.coalesce("days", F.lit(0))).alias("days_since_last"),
        _smoothed(F.col("_bad"), F.col("_visits"), bad_share, _CUISINE_PRIOR).alias("cuisine_bad_share"),
        F.coalesce(F.log1p("property_value"), F.lit(0.0)).alias("log_value"),
        F.col("property_value").isNull().cast("double").alias("value_unknown"),
        F.coalesce("age", F.lit(0.0)).alias("building_age"),
        F.col("age").isNull().cast("double").alias("age_unknown"),
    )


def next_visit_risk(visits: DataFrame, since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """The estimated chance, made before the visit, that each visit from
    ``since`` on is bad.

    A logistic regression over all visits before ``since``, fitted by Spark,
    so no visit tells anything about itself or an earlier one.  ``visits``
    comes from ``visits_with_history`` and is read several times: pass a
    stored table.  Without earlier visits every chance is one half."""
    past = visits.where(F.col("inspection_date") < F.lit(since))
    later = visits.where(F.col("inspection_date") >= F.lit(since))
    n, bad_share, log_score = past.agg(F.count(F.lit(1)), F.avg("is_bad"), F.avg("log_score")).first()
    if n == 0:
        return later.select("camis", "inspection_date", "is_bad", F.lit(0.5).alias("risk"))
    learner = LogisticRegression(labelCol="is_bad", family="binomial", regParam=1e-3, maxIter=50)
    steps = Pipeline(stages=[VectorAssembler(inputCols=_RISK_FEATURES, outputCol="features"), learner])
    model = steps.fit(_risk_features(past, past, bad_share, log_score))
    judged = model.transform(_risk_features(later, past, bad_share, log_score))
    risk = vector_to_array("probability")[1].alias("risk")
    return judged.select("camis", "inspection_date", "is_bad", risk)


def time_to_next_poor_visit(visits: DataFrame, poor_score: int = POOR_SCORE) -> DataFrame:
    """Per borough, the share of restaurants still without another poor visit
    so many days after one (Kaplan-Meier).

    A restaurant that hasn't had another one counts as at risk until its last
    visit.  ``visits`` has one row per restaurant and date.  Lengths are
    counted per borough and day first, so the running sums go over tables
    that the calendar bounds."""
    scored = visits.where(F.col("score").isNotNull()).select(
        "camis", F.col("boro").alias("borough"), "inspection_date", (F.col("score") >= poor_score).alias("is_poor")
    )
    restaurant = Window.partitionBy("camis")
    later = restaurant.orderBy("inspection_date").rowsBetween(1, Window.unboundedFollowing)
    next_poor = F.min(F.when(F.col("is_poor"), F.col("inspection_date"))).over(later)
    spells = (
        scored.withColumn("next_poor", next_poor)
        .withColumn("last_visit", F.max("inspection_date").over(restaurant))
        .where(F.col("is_poor") & F.col("borough").isNotNull())
        .withColumn("days", F.datediff(F.coalesce("next_poor", "last_visit"), "inspection_date"))
        .where(F.col("days") > 0)
    )
    lengths = spells.groupBy("borough", "days").agg(
        F.count(F.lit(1)).alias("spells"), F.count("next_poor").alias("poor")
    )
    borough = Window.partitionBy("borough")
    at_risk = F.sum("spells").over(borough.orderBy(F.col("days").desc()))
    stays = F.product(1 - F.col("poor") / F.col("at_risk")).over(borough.orderBy("days"))
    curve = lengths.withColumn("at_risk", at_risk).withColumn("share_waiting", stays)
    return curve.where(F.col("poor") > 0).select("borough", "days", "at_risk", "poor", "share_waiting")
