"""Small hand-built landed logs. All messages, ids and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

LOG_DDL = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, "
           "msg_key STRING, value STRING")


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")


# Eight notification lines: plain success; upper-case service with a bare fractional fee
# and an extra nested key; a failure; another service; a late row with an unknown code;
# an order crossing midnight with a bare code; a negative latency; a resend of line 1.
GOLDEN_MESSAGES = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000","requestId":"20170412030013393000001","receiveNotifyTime":"20170412030017393","provinceCode":"200"}',
    '{"serviceName":"RECHARGENOTIFYREQ","bussinessRst":"0000","chargefee":10.6,"requestId":"20170412030045000000002","receiveNotifyTime":"20170412030046500","provinceCode":"200","extra":{"a":1}}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"1001","chargefee":"5000","requestId":"20170412030100000000003","receiveNotifyTime":"20170412030109000","provinceCode":"100"}',
    '{"serviceName":"otherReq"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"20.6","requestId":"20170412030059999000005","receiveNotifyTime":"20170412030100000","provinceCode":"999"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"3000","requestId":"20170412235959900000006","receiveNotifyTime":"20170413000000100","provinceCode":210}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"500","requestId":"20170413000001000000007","receiveNotifyTime":"20170413000000750","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000","requestId":"20170412030013393000001","receiveNotifyTime":"20170412030017393","provinceCode":"200"}',
]

# Province names for the golden lines (made up; 200 and 201 share a name).
GOLDEN_DIM = [("100", "Northfield"), ("200", "Southport"), ("201", "Southport"), ("210", "Eastbay")]


def golden_rows(landed_twice: bool = True) -> list[tuple]:
    """The golden lines as landed records, one second apart; line 3 is landed twice."""
    rows = []
    for i, msg in enumerate(GOLDEN_MESSAGES):
        rows.append(("topup-notify-a", 0, 100 + i, ts(f"2017-04-13 00:00:{i:02d}.000"), None, msg))
    if landed_twice:
        rows.append(rows[2])
    return rows


def golden_log(spark, landed_twice: bool = True):
    return spark.createDataFrame(golden_rows(landed_twice), LOG_DDL)


def golden_dim(spark):
    return spark.createDataFrame(GOLDEN_DIM, "province_code STRING, province_name STRING")


GOOD = ('{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000",'
        '"requestId":"20170412030013393000001","receiveNotifyTime":"20170412030017393","provinceCode":"200"}')

# One bad variant of the good line per reject reason (made-up payloads).
BAD_CASES = [
    ("{bad", "bad_json"),
    ("[1]", "bad_json"),
    ("null", "bad_json"),
    ("", "bad_json"),
    (None, "bad_json"),
    ('{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000"', "bad_json"),
    ('{"bussinessRst":"0000","chargefee":"1000"}', "missing_service"),
    ('{"serviceName":null,"bussinessRst":"0000"}', "missing_service"),
    (GOOD.replace('"1000"', '"abc"'), "bad_fee"),
    (GOOD.replace('"1000"', '"50元"'), "bad_fee"),
    (GOOD.replace('"chargefee":"1000",', ''), "bad_fee"),
    (GOOD.replace('"1000"', '""'), "bad_fee"),
    (GOOD.replace('"bussinessRst":"0000"', '"bussinessRst":"1001"').replace('"1000"', '"N/A"'), "bad_fee"),
    (GOOD.replace('"20170412030013393000001"', '"201704120300"'), "bad_request_id"),
    (GOOD.replace('"20170412030013393000001"', '"20171312030013393000001"'), "bad_request_id"),
    (GOOD.replace('"20170412030013393000001"', '"R20170412030013393000001"'), "bad_request_id"),
    (GOOD.replace('"requestId":"20170412030013393000001",', ''), "bad_request_id"),
    (GOOD.replace('"receiveNotifyTime":"20170412030017393",', ''), "bad_notify_time"),
    (GOOD.replace('"20170412030017393"', '"2017-04-12 03:00:17.393"'), "bad_notify_time"),
    (GOOD.replace('"bussinessRst":"0000",', ''), "missing_result"),
    (GOOD.replace('"bussinessRst":"0000"', '"bussinessRst":null'), "missing_result"),
    (GOOD.replace(',"provinceCode":"200"', ''), "missing_province"),
]

# Variants that stay facts (made-up payloads): failure without fee, bare 0 result,
# "0000 " result, blank-padded code, empty code, three-decimal and negative fees.
FACT_CASES = [
    (GOOD.replace('"bussinessRst":"0000"', '"bussinessRst":"1001"').replace('"chargefee":"1000",', ''), 0, "0.00"),
    (GOOD.replace('"bussinessRst":"0000"', '"bussinessRst":0'), 0, "0.00"),
    (GOOD.replace('"bussinessRst":"0000"', '"bussinessRst":"0000 "'), 0, "0.00"),
    (GOOD.replace('"provinceCode":"200"', '"provinceCode":" 200"'), 1, "1000.00"),
    (GOOD.replace('"provinceCode":"200"', '"provinceCode":""'), 1, "1000.00"),
    (GOOD.replace('"1000"', '"10.125"'), 1, "10.13"),
    (GOOD.replace('"1000"', '" 49.9"'), 1, "49.90"),
    (GOOD.replace('"1000"', '"-20"'), 1, "-20.00"),
    (GOOD.replace('"1000"', '"-2.345"'), 1, "-2.35"),
    (GOOD.replace('"1000"', '"99999.99"'), 1, "99999.99"),
]
