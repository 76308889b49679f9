"""Learned scores: churn risk of active devices and next-day return of new devices.

Features are built with Spark aggregations over per-device daily activity,
and the models are Spark ML logistic regressions, trained and applied on the
cluster.  Each weekly cutoff contributes its own training rows: a daily
activity row fans out to the few cutoffs whose look-back window contains it,
so no device's history is ever collected into one place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilog.session import stored
from mobilog.sources.tables import parse_day

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14
CHURN_FEATURES = ["active_7", "active_14", "active_28", "events_14", "sessions_14", "page_views_14",
                  "event_types_14", "days_since_last", "tenure_days"]
RETURN_FEATURES = ["events", "sessions", "page_views", "event_types", "active_span_min", "orders", "carts",
                   "weekday"]


def daily_device_activity(clean: DataFrame) -> DataFrame:
    """Per (dt, deviceid): events, client sessions, page views and event types."""
    return (clean.groupBy("dt", "deviceid")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("sessionid").alias("sessions"),
                 F.count_if(F.col("eventid") == "pageView").alias("page_views"),
                 F.count_distinct("eventid").alias("event_types")))


def _cutoffs(first, last, step_days=7) -> list[_dt.date]:
    out, d = [], parse_day(first)
    while d <= parse_day(last):
        out.append(d)
        d += _dt.timedelta(days=step_days)
    return out


def churn_features(daily: DataFrame, first_seen: DataFrame, cutoffs) -> DataFrame:
    """Features per (device, cutoff) over the LOOKBACK_DAYS before each cutoff."""
    cut = F.array(*[F.lit(c) for c in cutoffs])
    rows = (daily.withColumn("cutoff", F.explode(F.filter(cut, lambda c: (F.col("dt") <= c)
                                                          & (F.col("dt") > F.date_sub(c, LOOKBACK_DAYS)))))
            .withColumn("age", F.datediff("cutoff", "dt")))
    feats = (rows.groupBy("deviceid", "cutoff")
             .agg(F.count_if(F.col("age") < 7).alias("active_7"),
                  F.count_if(F.col("age") < 14).alias("active_14"),
                  F.count(F.lit(1)).alias("active_28"),
                  F.sum(F.when(F.col("age") < 14, F.col("events"))).alias("events_14"),
                  F.sum(F.when(F.col("age") < 14, F.col("sessions"))).alias("sessions_14"),
                  F.sum(F.when(F.col("age") < 14, F.col("page_views"))).alias("page_views_14"),
                  F.max(F.when(F.col("age") < 14, F.col("event_types"))).alias("event_types_14"),
                  F.min("age").alias("days_since_last")))
    feats = feats.join(first_seen, "deviceid", "left").withColumn(
        "tenure_days", F.coalesce(F.datediff("cutoff", "first_seen"), F.col("active_28")))
    return feats.where(F.col("active_14") > 0).fillna(0, subset=CHURN_FEATURES)


def churn_labels(daily: DataFrame, cutoffs) -> DataFrame:
    """(device, cutoff) pairs active within HORIZON_DAYS after the cutoff."""
    cut = F.array(*[F.lit(c) for c in cutoffs])
    return (daily.withColumn("cutoff", F.explode(F.filter(cut, lambda c: (F.col("dt") > c)
                                                          & (F.col("dt") <= F.date_add(c, HORIZON_DAYS)))))
            .select("deviceid", "cutoff").distinct().withColumn("_returned", F.lit(True)))


def fit_probability(rows: DataFrame, features: list[str]) -> Column:
    """The probability of label 1 as a column over the features, from a logistic regression fitted to the rows.

    Null without rows to fit.  The coefficients are taken over into a plain
    expression, so scoring needs no model object on the executors.
    """
    if rows.isEmpty():
        return F.lit(None).cast("double")
    _, scaler, model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(rows).stages
    score = F.lit(float(model.intercept))
    for name, weight, mean, deviation in zip(features, model.coefficients, scaler.mean, scaler.std, strict=True):
        if deviation:
            score = score + (F.col(name) - float(mean)) * float(weight / deviation)
    return 1 / (1 + F.exp(-score))


def ranking_quality(rows: DataFrame, probability: Column, bins: int = 10_000) -> float | None:
    """The chance that a row with label 1 has a higher probability than one with label 0 (AUC), to within one bin.

    None unless both labels occur.
    """
    counts = (rows.groupBy(F.floor(probability * bins).alias("bin"))
              .agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")).where("bin is not null").orderBy("bin").collect())
    ones, zeros = sum(r["ones"] for r in counts), sum(r["zeros"] for r in counts)
    won, lower = 0.0, 0
    for r in counts:
        won += r["ones"] * (lower + r["zeros"] / 2)
        lower += r["zeros"]
    return won / (ones * zeros) if ones and zeros else None


def fit_churn_model(daily: DataFrame, first_seen: DataFrame, first_day, last_day):
    """Train on weekly cutoffs whose horizon is fully observed; returns (probability, test AUC, scoring cutoff).

    The latest such cutoff is the test; training ends a whole horizon before it,
    so no training label looks into the test period.
    """
    last = parse_day(last_day)
    train_cuts = _cutoffs(parse_day(first_day) + _dt.timedelta(days=LOOKBACK_DAYS // 2),
                          last - _dt.timedelta(days=HORIZON_DAYS))
    labeled = (churn_features(daily, first_seen, train_cuts)
               .join(churn_labels(daily, train_cuts), ["deviceid", "cutoff"], "left")
               .withColumn("label", F.when(F.col("_returned"), 0.0).otherwise(1.0)))
    labeled = stored(labeled, "churn-rows")  # fitting and evaluation read the rows several times
    test_cut = max(train_cuts)
    train = labeled.where(F.col("cutoff") <= F.lit(test_cut - _dt.timedelta(days=HORIZON_DAYS)))
    test = labeled.where(F.col("cutoff") == F.lit(test_cut))
    probability = fit_probability(train, CHURN_FEATURES)
    return probability, ranking_quality(test, probability), last


def churn_scores(daily: DataFrame, first_seen: DataFrame, first_day, last_day) -> DataFrame:
    """Churn risk of each device active in the HORIZON_DAYS before ``last_day``.

    ``churn_risk`` is the model's probability that the device makes no clean
    event in the next HORIZON_DAYS days; ``risk_band`` cuts it at 0.5 and 0.8.
    """
    probability, auc, last = fit_churn_model(daily, first_seen, first_day, last_day)
    current = churn_features(daily, first_seen, [last])
    scored = current.withColumn("churn_risk", probability)
    return scored.select(
        F.col("cutoff").alias("dt"), "deviceid", "churn_risk",
        F.when(F.col("churn_risk") >= 0.8, "high").when(F.col("churn_risk") >= 0.5, "medium")
        .otherwise("low").alias("risk_band"),
        "active_7", "active_14", "days_since_last", "tenure_days",
        F.lit(auc).cast("double").alias("holdout_auc"))


def return_dataset(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per device registered in the data's days: first-day features and next-day label."""
    per_day = (clean.groupBy("dt", "deviceid")
               .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("sessionid").alias("sessions"),
                    F.count_if(F.col("eventid") == "pageView").alias("page_views"),
                    F.count_distinct("eventid").alias("event_types"),
                    ((F.max("timestamp") - F.min("timestamp")) / F.lit(60000.0)).alias("active_span_min"),
                    F.count_if(F.col("eventid") == "提交订单").alias("orders"),
                    F.count_if(F.lower(F.trim("eventid")) == "addcart").alias("carts")))
    reg = registry.select("deviceid", "create_date").distinct()
    feats = (reg.join(per_day, (reg["deviceid"] == per_day["deviceid"]) & (reg["create_date"] == per_day["dt"]))
             .select(reg["deviceid"], "create_date", "events", "sessions", "page_views", "event_types",
                     "active_span_min", "orders", "carts")
             .withColumn("weekday", F.dayofweek("create_date")))
    nxt = per_day.select("deviceid", F.date_sub("dt", 1).alias("create_date"), F.lit(1.0).alias("_next"))
    last_day = clean.agg(F.max("dt")).first()[0]
    return (feats.join(nxt, ["deviceid", "create_date"], "left")
            .withColumn("label", F.coalesce("_next", F.lit(0.0)))
            .withColumn("known", F.col("create_date") < F.lit(last_day)).drop("_next"))


def return_predictions(clean: DataFrame, registry: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Probability that each new device returns the day after registering.

    Trained on the earliest cohorts (``train_fraction`` of the days with a
    known outcome) and applied to every cohort; ``holdout_auc`` is measured on
    the later known cohorts only.  Without a known outcome the probability is null.
    """
    data = stored(return_dataset(clean, registry), "return-rows")
    days = sorted(r[0] for r in data.where("known").select("create_date").distinct().collect())
    split = days[min(len(days) - 1, int(len(days) * train_fraction))] if days else _dt.date(1970, 1, 1)
    known = data.where("known")
    probability = fit_probability(known.where(F.col("create_date") < F.lit(split)), RETURN_FEATURES)
    auc = ranking_quality(known.where(F.col("create_date") >= F.lit(split)), probability)
    scored = data.withColumn("return_probability", probability)
    return scored.select("deviceid", "create_date", "return_probability",
                         F.when(F.col("known"), F.col("label") == 1.0).alias("returned"),
                         (F.col("create_date") < F.lit(split)).alias("in_training"),
                         F.lit(auc).cast("double").alias("holdout_auc"))
