"""Learnt models over the KPI history: an hourly success-rate forecast and a minute spike scorer.

Both are fitted with plain aggregations (the parameters of each model are
sums and quantiles per group), so training scales with the fact table like
any KPI, and scoring is a join against a table with one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.times import arrival_day
from topuplens.operators.dimensions import province_dim_table
from topuplens.operators.facts import facts_query
from topuplens.operators.reports import hour_grid, minute_grid, named_totals
from topuplens.session import materialize
from topuplens.sources.tables import read_log

# Success-rate forecast: weight of a day halves every HALF_LIFE_DAYS days of age,
# and each (province, hour) rate is shrunk toward its province's rate with the
# weight of PRIOR_ORDERS orders.
HALF_LIFE_DAYS = 3.0
PRIOR_ORDERS = 20.0

# Spike model: a minute whose robust z-score exceeds SPIKE_SCORE is flagged;
# 1.4826 scales a median absolute deviation to a standard deviation.
SPIKE_SCORE = 3.5
MAD_SCALE = 1.4826
# Failure shares are smoothed toward the overall share with this many pseudo-orders,
# and each feature's scale is at least its floor (log-volume units, share units).
SHARE_PSEUDO_ORDERS = 10.0
VOLUME_SCALE_FLOOR = 0.25
SHARE_SCALE_FLOOR = 0.02


def _day_number(day_col: str = "day"):
    return F.datediff(F.to_date(day_col, "yyyyMMdd"), F.lit("1970-01-01").cast("date"))


def forecast_success_rates(hourly: DataFrame, half_life: float = HALF_LIFE_DAYS,
                           prior_orders: float = PRIOR_ORDERS) -> DataFrame:
    """Next day's success rate per (province, hour) from (day, hour, province, total, succ) rows.

    A recency-weighted rate per (province, hour), shrunk toward the province's
    recency-weighted rate over all hours; hours a province never saw get the
    province rate.
    """
    numbered = hourly.withColumn("_d", _day_number())
    last = numbered.agg(F.max("_d")).first()[0]
    weight = F.pow(F.lit(0.5), (F.lit(last) - F.col("_d")) / F.lit(half_life))
    weighted = numbered.select("province", "hour", (weight * F.col("total")).alias("wt"),
                               (weight * F.col("succ")).alias("ws"), "_d")
    per_hour = weighted.groupBy("province", "hour").agg(
        F.sum("wt").alias("wt"), F.sum("ws").alias("ws"), F.countDistinct("_d").alias("days_seen"))
    per_province = weighted.groupBy("province").agg(
        F.try_divide(F.sum("ws"), F.sum("wt")).alias("prior"))
    # Every hour of every province seen: hours without history fall back to the province rate.
    grid = hour_grid(per_province.select(F.col("province").alias("day"))).withColumnRenamed("day", "province")
    joined = grid.join(per_hour, ["province", "hour"], "left").join(per_province, "province")
    rate = (F.coalesce("ws", F.lit(0.0)) + F.lit(prior_orders) * F.col("prior")) / \
        (F.coalesce("wt", F.lit(0.0)) + F.lit(prior_orders))
    forecast_day = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), last + 1), "yyyyMMdd")
    return joined.select(
        forecast_day.alias("forecast_day"), "province", "hour", rate.alias("forecast_rate"),
        F.col("prior").alias("province_rate"), F.coalesce("wt", F.lit(0.0)).alias("weighted_orders"),
        F.coalesce("days_seen", F.lit(0)).cast("bigint").alias("days_seen"))


def province_hour_totals(spark: SparkSession, root: str) -> DataFrame:
    return named_totals(facts_query(spark, root), province_dim_table(spark, root),
                        ["day", "hour"], ["total", "succ"])


def success_rate_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast for the day after the last one; orders dated after the latest arrival are left out."""
    latest = read_log(spark, root, ["kafka_ts"], spread=False).agg(arrival_day(F.max("kafka_ts"))).first()[0]
    history = province_hour_totals(spark, root).where(F.col("day") <= latest)
    return forecast_success_rates(materialize(history, "forecast-input"))


def minute_features(facts: DataFrame, pseudo_orders: float = SHARE_PSEUDO_ORDERS) -> DataFrame:
    """Per day and minute (all 1,440): orders, failures, smoothed failure share, log volume."""
    minutes = materialize(facts.groupBy("day", "hour", "minute").agg(
        F.count(F.lit(1)).alias("total"), F.sum("succ").alias("succ")), "minute-totals")
    sums = minutes.agg(F.sum("total").alias("t"), F.sum("succ").alias("s")).first()
    overall = 1.0 - float(sums["s"]) / float(sums["t"]) if sums["t"] else 0.0
    grid = minute_grid(minutes.select("day").distinct()).drop("minute_of_day")
    joined = grid.join(minutes, ["day", "hour", "minute"], "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    fails = (total - F.coalesce("succ", F.lit(0))).cast("bigint")
    share = (fails + F.lit(pseudo_orders * overall)) / (total + F.lit(pseudo_orders))
    return joined.select("day", "hour", "minute", total.alias("total"), fails.alias("failures"),
                         share.alias("failure_share"), F.log1p(total.cast("double")).alias("log_volume"))


def _robust_scale(mad, std, floor: float):
    scaled = F.when(mad > 0, mad * F.lit(MAD_SCALE)).otherwise(std)
    return F.greatest(F.coalesce(scaled, F.lit(floor)), F.lit(floor))


def fit_spike_model(features: DataFrame) -> DataFrame:
    """Per hour of day: median and robust scale of log volume and of failure share."""
    med = features.groupBy("hour").agg(
        F.percentile_approx("log_volume", 0.5, 10_000).alias("vol_med"),
        F.percentile_approx("failure_share", 0.5, 10_000).alias("share_med"),
        F.stddev_pop("log_volume").alias("vol_std"), F.stddev_pop("failure_share").alias("share_std"))
    dev = features.join(F.broadcast(med), "hour").groupBy(
        "hour", "vol_med", "share_med", "vol_std", "share_std").agg(
        F.percentile_approx(F.abs(F.col("log_volume") - F.col("vol_med")), 0.5, 10_000).alias("vol_mad"),
        F.percentile_approx(F.abs(F.col("failure_share") - F.col("share_med")), 0.5, 10_000).alias("share_mad"))
    return dev.select(
        "hour", "vol_med", "share_med",
        _robust_scale(F.col("vol_mad"), F.col("vol_std"), VOLUME_SCALE_FLOOR).alias("vol_scale"),
        _robust_scale(F.col("share_mad"), F.col("share_std"), SHARE_SCALE_FLOOR).alias("share_scale"))


def score_minutes(features: DataFrame, model: DataFrame, threshold: float = SPIKE_SCORE) -> DataFrame:
    """Robust z-scores of volume and failure share against the minute's hour-of-day profile."""
    scored = features.join(F.broadcast(model), "hour").select(
        "day", "hour", "minute", "total", "failures", "failure_share",
        ((F.col("log_volume") - F.col("vol_med")) / F.col("vol_scale")).alias("volume_z"),
        ((F.col("failure_share") - F.col("share_med")) / F.col("share_scale")).alias("failure_z"))
    score = F.greatest(F.abs("volume_z"), F.abs("failure_z"))
    return scored.withColumn("score", score).withColumn("is_spike", F.col("score") > threshold)


def failure_spike_model(spark: SparkSession, root: str) -> DataFrame:
    features = materialize(minute_features(facts_query(spark, root)), "minute-features")
    return score_minutes(features, fit_spike_model(features))
