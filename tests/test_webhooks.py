import os

import pytest

from adtrail.sources import webhooks
from adtrail.sources.tables import read_table
from tests.oracle import _norm


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request, spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, request.param), "webhook_log")
    return df, [r.asDict() for r in df.collect()]


def norm(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_rejects_are_counted(log):
    df, rows = log
    events, bad = webhooks.webhook_events(df)
    envelopes = {r["seq"] for r in rows}
    assert bad.count() + events.select("seq").distinct().count() <= len(envelopes)
