"""A small hand-built shop: contacts, clicks, messages, orders and spend.

All rows are made up for the tests. Times are UTC; the business calendar is
Asia/Ho_Chi_Minh (UTC+7). The period 2026-06-01..2026-06-02 starts at
2026-05-31 17:00 UTC and ends before 2026-06-02 17:00 UTC.
"""

import datetime as dt
from decimal import Decimal

from adtrail import schemas
from adtrail.functions.periods import Period
from adtrail.sources.tables import Tables

PERIOD = Period.of("2026-06-01", "2026-06-02")


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc) if text else None


def d(text):
    return dt.date.fromisoformat(text)


def frame(spark, schema, rows):
    names = schema.fieldNames()
    full = [tuple(row.get(n) for n in names) for row in rows]
    return spark.createDataFrame(full, schema)


CONTACTS = [
    dict(psid="u1", platform="facebook", page_id="P1", phone="0901000001"),
    dict(psid="u2", platform="facebook", page_id="P1", phone="0901000002"),
    dict(psid="u3", platform="facebook", page_id="P1", phone="0901000002"),
    dict(psid="u4", platform="facebook", page_id="P1", phone=None),
    dict(psid="u5", platform="facebook", page_id="P1", phone=None),
    dict(psid="P1", platform="facebook", page_id="P1", phone=None),
]
REFERRALS = [
    dict(id=1, psid="u1", ad_id="A", source="ADS", referred_at=ts("2026-05-30 02:00:00")),
    dict(id=2, psid="u4", ad_id=None, ref="promo", source="SHORTLINK", referred_at=ts("2026-05-31 17:00:00")),
    dict(id=3, psid="u2", ad_id="A", source="ADS", referred_at=ts("2026-06-01 03:00:00")),
    dict(id=4, psid="u3", ad_id="A", source="ADS", referred_at=ts("2026-06-01 04:00:00")),
    dict(id=5, psid="u1", ad_id="B", source="ADS", referred_at=ts("2026-06-02 02:00:00")),
    dict(id=6, psid="u5", ad_id=None, ref="story", source="ADS", referred_at=ts("2026-06-02 06:00:00")),
]
MESSAGES = [
    dict(message_id="m1", psid="u1", direction="in", body="xin chao", sent_at=ts("2026-05-30 02:00:00")),
    dict(message_id="m2", psid="u4", direction="in", body="gia bao nhieu", sent_at=ts("2026-05-31 17:00:00")),
    dict(message_id="m3", psid="u2", direction="in", body="sdt 0901 000 002", sent_at=ts("2026-06-01 03:00:00")),
    dict(message_id="m4", psid="P1", direction="out", body="chao ban", sent_at=ts("2026-06-01 03:05:00")),
    dict(message_id="m5", psid="u3", direction="in", body=None, sent_at=ts("2026-06-01 04:00:00")),
    dict(message_id="m6", psid="u1", direction="in", body="dat lich", sent_at=ts("2026-06-02 02:00:00")),
    dict(message_id="m7", psid="u5", direction="in", body="hello", sent_at=ts("2026-06-02 06:00:00")),
    dict(message_id="m8", psid="u4", direction="in", body="con khong", sent_at=ts("2026-06-02 17:00:00")),
]
ORDERS = [
    dict(order_id="o1", phone="0901000001", revenue=Decimal(1000000), ordered_at=ts("2026-06-01 05:00:00")),
    dict(order_id="o2", phone="0901000002", revenue=Decimal(500000), ordered_at=ts("2026-06-02 05:00:00")),
    dict(order_id="o3", psid="u1", revenue=Decimal(300000), ordered_at=ts("2026-06-02 08:00:00")),
    dict(order_id="o4", phone="0901000009", revenue=Decimal(200000), ordered_at=ts("2026-06-02 09:00:00")),
    dict(order_id="o5", phone="0901000001", psid="u2", revenue=Decimal(100000), ordered_at=ts("2026-06-02 10:00:00")),
]
SPEND = [
    dict(ad_id="A", date=d("2026-05-30"), spend=Decimal(100000), results_msg=1),
    dict(ad_id="A", date=d("2026-06-01"), spend=Decimal(400000), results_msg=3),
    dict(ad_id="B", date=d("2026-06-02"), spend=Decimal(800000), results_msg=1),
    dict(ad_id="C", date=d("2026-06-02"), spend=Decimal(100000), results_msg=None),
]


def golden_tables(spark):
    return Tables(
        contacts=frame(spark, schemas.CONTACTS, CONTACTS),
        chat_messages=frame(spark, schemas.CHAT_MESSAGES, MESSAGES),
        ad_referrals=frame(spark, schemas.AD_REFERRALS, REFERRALS),
        shop_orders=frame(spark, schemas.SHOP_ORDERS, ORDERS),
        ad_spend=frame(spark, schemas.AD_SPEND, SPEND),
        threads=frame(spark, schemas.THREADS, []),
    )
