"""One odd field costs its own value, never its siblings. All bodies here are made up for the tests."""

import datetime as dt
import json

import pytest

from adtrail import jobs, schemas
from adtrail.functions.periods import Period, local_day, utc_time
from adtrail.plans.pipelines import sync_window
from adtrail.sources import  webhooks

AT = dt.datetime(2026, 6, 1, 12)


def landed(spark, name, *bodies):
    schema = schemas.FEEDS[name]
    texts = [b if isinstance(b, str) else json.dumps(b) for b in bodies]
    rows = [[{"seq": i, "received_at": AT, "body": t}.get(f.name, "x") for f in schema.fields] for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def delivery(*events):
    return {"object": "page", "entry": [{"id": "p", "messaging": list(events)}]}


@pytest.mark.parametrize("odd", [
    {"referral": []}, {"postback": "x"}, {"timestamp": "NaN"}, {"timestamp": 1e30}, {"timestamp": 1780000000000000000}, {"message": 7},
])
def test_odd_event_keeps_the_delivery(spark, odd):
    good = {"sender": {"id": "1"}, "timestamp": 1780000000000, "message": {"mid": "m", "text": "hi"}}
    feed = landed(spark, "webhook_log", delivery({"sender": {"id": "2"}, "timestamp": 1780000000000} | odd, good))
    events, bad = webhooks.webhook_events(feed)
    rows = {r["psid"]: r for r in events.collect()}
    assert set(rows) == {"1", "2"} and rows["1"]["has_message"] and not rows["2"]["has_referral"]
    assert bad.count() == 0


def test_only_non_objects_are_rejected_whole(spark):
    feed = landed(spark, "webhook_log", "[1]", "{\"entry\": [", "7", delivery({"sender": {"id": "1"}}))
    events, bad = webhooks.webhook_events(feed)
    assert events.count() == 1 and sorted(r["seq"] for r in bad.collect()) == [0, 1, 2]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Ho_Chi_Minh", "America/New_York"])
def test_days_and_times_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = spark.createDataFrame([("2026-06-01T20:30:00",), ("2026-06-01 20:30:00+00:00",), ("2026-06-02T03:30:00+07:00",)], "t string")
        at = texts.select(utc_time(texts.t).alias("at"))
        rows = at.selectExpr("unix_seconds(at) AS s", "at").select(
            "s", local_day("at").cast("string").alias("utc"), local_day("at", "Asia/Ho_Chi_Minh").cast("string").alias("local")
        ).collect()
        assert {tuple(r) for r in rows} == {(1780345800, "2026-06-01", "2026-06-02")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_single_bound_leaves_the_other_side_open():
    assert Period.from_bounds(None, None) is None
    assert jobs._period("2026-07-01", None).until.year == 9999
    assert jobs._period(None, "2026-07-01").since.year == 1900
    day = dt.date(2026, 6, 10)
    assert sync_window(day) == (dt.date(2026, 6, 7), dt.date(2026, 6, 9))
    assert sync_window(day, since="2026-06-01") == (dt.date(2026, 6, 1), dt.date(2026, 6, 9))
    assert sync_window(day, until="2026-06-05") == (dt.date(2026, 6, 3), dt.date(2026, 6, 5))
