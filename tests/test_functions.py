"""Column functions on hand-built values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from topuplens.functions import (
    arrival_day, compact_time, decode_payload, fee_amount, latency_ms, notify_time, request_time,
)


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_decode_marks_non_objects_corrupt(spark):
    # Deliberately broken payloads, made up for the test.
    values = ['{"serviceName":"x"}', "{bad", "[1]", "null", "", None, "123", '"s"', '{"a":1',
              '  {"serviceName":"y"}  ']
    got = _one(spark, values, "v STRING", decode_payload("v").alias("d"))
    assert [d["corrupt"] for d in got] == [False, True, True, True, True, True, True, True, True, False]
    assert got[0]["serviceName"] == "x" and got[9]["serviceName"] == "y"
    assert all(d["serviceName"] is None for d in got[1:9])


def test_decode_keeps_text_of_bare_numbers_and_ignores_nested_keys(spark):
    values = ['{"chargefee":10.6,"provinceCode":255,"bussinessRst":0,"extra":{"chargefee":"x"}}',
              '{"chargefee":null,"provinceCode":" 255","bussinessRst":"0000 "}']
    got = _one(spark, values, "v STRING", decode_payload("v").alias("d"))
    assert (got[0]["chargefee"], got[0]["provinceCode"], got[0]["bussinessRst"]) == ("10.6", "255", "0")
    assert (got[1]["chargefee"], got[1]["provinceCode"], got[1]["bussinessRst"]) == (None, " 255", "0000 ")


def test_decode_is_strict_and_keeps_literal_numbers(spark):
    # Payloads made up for the test.
    fees = ["10.60", "12345678.5", "0.0005", "1e5", "-0.50"]
    got = _one(spark, [f'{{"chargefee": {fee} , "x":1}}' for fee in fees], "v STRING", decode_payload("v").alias("d"))
    assert [(d["corrupt"], d["chargefee"]) for d in got] == [(False, fee) for fee in fees]
    broken = ['{"chargefee": NaN}', '{"a": -Infinity}', '{"chargefee":5}]', '{"chargefee":5}],[{"chargefee":6}', '{"a":1},', ',{"a":1}',
              '{"a":1} tail', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"chargefee":01}', '{"chargefee":1.}']
    assert all(d["corrupt"] for d in _one(spark, broken, "v STRING", decode_payload("v").alias("d")))
    assert _one(spark, ["1e5", "10\n", "12345678.5"], "v STRING", fee_amount("v")) == [None, None, Decimal("12345678.50")]
    assert _one(spark, ["20170412030013393\n"], "v STRING", notify_time("v")) == [None]


def test_fee_amount_rounds_half_up_and_rejects_words(spark):
    values = ["10", " 20", "49.9", "10.125", "10.124", "-2.345", "-50", "99999.99", "5.",
              "abc", "N/A", "50元", "", "  ", None, "1e5", ".5", "0.0049999"]
    got = _one(spark, values, "v STRING", fee_amount("v"))
    want = [Decimal("10.00"), Decimal("20.00"), Decimal("49.90"), Decimal("10.13"), Decimal("10.12"),
            Decimal("-2.35"), Decimal("-50.00"), Decimal("99999.99"), Decimal("5.00"),
            None, None, None, None, None, None, None, None, Decimal("0.00")]
    assert got == want


def test_compact_time_is_strict_and_zone_independent(spark):
    values = ["20170412030013393", "20171312030013393", "20170230030013393", "20170412240013393",
              "2017041203001339", "2017-04-12 03:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        millis = _one(spark, values, "v STRING", F.unix_millis(notify_time("v")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = dt.datetime(2017, 4, 12, 3, 0, 13, 393000, tzinfo=dt.timezone.utc).timestamp() * 1000
    assert millis == [int(epoch), None, None, None, None, None]


def test_request_time_uses_first_17_digits_only(spark):
    values = ["20170412030013393000001", "2017041203001339", "R20170412030013393", None]
    got = _one(spark, values, "v STRING", F.unix_millis(request_time("v")))
    assert got[0] is not None and got[1:] == [None, None, None]


def test_latency_is_signed_and_spans_midnight(spark):
    df = spark.createDataFrame([("20170412235959900", "20170413000000100"),
                                ("20170413000001000", "20170413000000750")], "r STRING, n STRING")
    got = [r[0] for r in df.select(latency_ms(compact_time("r"), compact_time("n"))).collect()]
    assert got == [200, -250]


def test_arrival_day_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 30),)], "t TIMESTAMP")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = df.select(arrival_day(F.to_utc_timestamp("t", "UTC"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(got) == 8
    utc = df.select(arrival_day("t")).first()[0]
    assert utc == "20260302"


def test_decode_matches_key_names_exactly(spark):
    values = ['{"ServiceName":"x","servicename":"y"}', '{"serviceName":"z","SERVICENAME":"w"}']
    got = _one(spark, values, "v STRING", decode_payload("v").alias("d"))
    assert [d["serviceName"] for d in got] == [None, "z"]
    assert [d["corrupt"] for d in got] == [False, False]


def test_only_texts_with_a_bare_number_are_rewritten(spark, capsys):
    values = ['{"chargefee":"5"}', '{"chargefee" :\t-5.10}', '{"chargefee":\n7}', None]
    df = spark.createDataFrame([(v,) for v in values], "v STRING").select(decode_payload("v").alias("d"))
    assert [r.d["chargefee"] for r in df.collect()] == ["5", "-5.10", "7", None]
    df.explain(True)
    assert "CASE WHEN RLIKE(v" in capsys.readouterr().out
