"""Touches and the reports built on them, worked by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from adtrail import schemas
from adtrail.operators.touches import first_touch, last_touch

NOON = dt.datetime(2026, 5, 1, 12)


@pytest.fixture(scope="module")
def referrals(spark):
    rows = [(1, "a", "A1", "ADS", 0), (2, "a", "A2", "ADS", 5), (3, "a", "A3", "SHORTLINK", 9), (4, "a", "A4", "ADS", None),
            (5, "b", "A1", "ADS", 3), (6, "b", "A2", "ADS", 3), (7, "c", "A2", "ADS", None), (8, None, "A5", "ADS", 1)]
    full = [(i, p, None, None, ad, None, s, None, None, None if h is None else NOON + dt.timedelta(hours=h), None) for i, p, ad, s, h in rows]
    return spark.createDataFrame(full, schemas.AD_REFERRALS)


def test_first_and_last_touch(referrals):
    """Timed clicks come before untimed ones, and the id decides between equal times."""
    assert {r.psid: r.ad_id for r in last_touch(referrals).collect()} == {"a": "A2", "b": "A2", "c": "A2", None: "A5"}
    assert {r.psid: r.ad_id for r in first_touch(referrals).collect()} == {"a": "A1", "b": "A1", "c": "A2", None: "A5"}
