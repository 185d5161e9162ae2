"""Learnt models: held-out accuracy of the forecast and detection of an injected spike."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import LOG_DDL, golden_dim
from tests.test_streaming import _msg
from topuplens.operators import models
from topuplens.sources.tables import table_path


def test_forecast_beats_a_flat_rate_on_the_held_out_day(spark, sf001):
    history = models.province_hour_totals(spark, sf001).persist()
    last = history.agg(F.max("day")).first()[0]
    train = history.filter(F.col("day") < last)
    held = history.filter(F.col("day") == last)
    forecast = models.forecast_success_rates(train)
    assert forecast.select("forecast_day").distinct().first()[0] == last
    flat = train.agg(F.sum("succ") / F.sum("total")).first()[0]
    scored = held.join(forecast, ["province", "hour"]).select(
        "total", (F.col("succ") / F.col("total")).alias("actual"), "forecast_rate").collect()
    assert scored
    weight = sum(r["total"] for r in scored)
    model_err = sum(r["total"] * abs(r["actual"] - r["forecast_rate"]) for r in scored) / weight
    flat_err = sum(r["total"] * abs(r["actual"] - flat) for r in scored) / weight
    assert model_err <= flat_err * 1.05
    history.unpersist()


def test_forecast_covers_every_hour_of_every_province(spark):
    rows = [("20260301", "05", "A", 10, 9), ("20260302", "05", "A", 10, 5), ("20260302", "07", "B", 4, 4)]
    hourly = spark.createDataFrame(rows, "day STRING, hour STRING, province STRING, total BIGINT, succ BIGINT")
    got = models.forecast_success_rates(hourly)
    assert got.count() == 48
    a5 = got.filter("province = 'A' AND hour = '05'").first()
    a6 = got.filter("province = 'A' AND hour = '06'").first()
    assert a6["forecast_rate"] == a6["province_rate"] and a6["days_seen"] == 0
    # The recent day weighs more: the rate sits nearer 0.5 than 0.9.
    assert a5["forecast_rate"] < 0.7 and a5["forecast_day"] == "20260303"


def test_an_order_dated_far_ahead_does_not_move_the_forecast(spark, scratch):
    arrival = dt.datetime(2026, 3, 2, 12)
    rows = [("t", 0, 0, arrival, None, _msg("20260302110000000", "20260302110001000")),
            ("t", 0, 1, arrival, None, _msg("20990101110000000", "20990101110001000", code="999"))]  # made up
    spark.createDataFrame(rows, LOG_DDL).write.parquet(table_path(scratch, "recharge_log"))
    golden_dim(spark).write.parquet(table_path(scratch, "province_dim"))
    got = models.success_rate_forecast(spark, scratch)
    assert [tuple(r) for r in got.select("forecast_day", "province").distinct().collect()] == [("20260303", "Southport")]


def test_spike_scorer_flags_an_injected_failure_burst(spark):
    # Made-up minute series: ten steady days, then one minute where most orders fail.
    rows = []
    for d in range(10):
        day = (dt.date(2026, 3, 1) + dt.timedelta(days=d)).strftime("%Y%m%d")
        for m in range(0, 1440, 7):
            total = 20 + (m * 13 + d * 7) % 5
            fails = 1 + (m + d) % 2
            rows.append((day, f"{m // 60:02d}", f"{m % 60:02d}", total, fails))
    rows.append(("20260310", "12", "03", 22, 18))
    facts_like = spark.createDataFrame(rows, "day STRING, hour STRING, minute STRING, total BIGINT, failures BIGINT")
    expanded = facts_like.select("day", "hour", "minute", F.explode(F.sequence(F.lit(1), F.col("total"))).alias("i"),
                                 "failures").select("day", "hour", "minute",
                                                    F.when(F.col("i") <= F.col("failures"), 0).otherwise(1).cast("bigint").alias("succ"))
    features = models.minute_features(expanded)
    scored = models.score_minutes(features, models.fit_spike_model(features))
    top = scored.orderBy(F.col("score").desc()).first()
    assert (top["day"], top["hour"], top["minute"]) == ("20260310", "12", "03")
    assert top["is_spike"]
