"""Report documents parse back to the report rows; the payload archive round-trips byte for byte."""

import datetime as dt
import glob
import json
import os
from collections import Counter
from decimal import Decimal

from adtrail import jobs
from adtrail.sources.tables import read_table


def _num(v):
    return None if v is None else Decimal(str(v))


def test_attribution_document_matches_report(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    folder = str(tmp_path / "doc")
    doc = jobs.export_attribution(spark, root, folder=folder).first()
    parsed = json.loads(doc.document)
    written = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{folder}/*.json"))
    assert json.loads(written) == parsed
    assert (parsed["since"], parsed["until"], parsed["tz"]) == ("2026-06-01", "2026-06-30", "Asia/Ho_Chi_Minh")
    report = jobs.attribution_report(spark, root).collect()
    assert [r["ad_id"] for r in parsed["by_ad"]] == [r.ad_id for r in report]
    for got, want in zip(parsed["by_ad"], report):
        assert {k: _num(v) if k != "ad_id" else v for k, v in got.items()} == {
            k: (_num(v) if k != "ad_id" else v) for k, v in want.asDict().items()
        }
    summary = jobs.attribution_summary(spark, root).first()
    assert {k: _num(v) for k, v in parsed["summary"].items()} == {k: _num(v) for k, v in summary.asDict().items()}


def test_clv_document_matches_top_customers(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    doc = jobs.export_clv(spark, root, limit=50, folder=str(tmp_path / "clv")).first()
    parsed = json.loads(doc.document)
    top = jobs.top_customers(spark, root, 50).collect()
    assert doc["count"] == parsed["count"] == len(top)

    def when(text):
        return None if text is None else dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)

    got = [(c["phone"], c["first_ad"], c["orders"], _num(c["clv"]), when(c["first_order"]), when(c["last_order"]))
           for c in parsed["customers"]]
    want = [(r.phone, r.first_ad, r.orders, _num(r.clv),
             None if r.first_order is None else r.first_order.replace(tzinfo=dt.timezone.utc),
             None if r.last_order is None else r.last_order.replace(tzinfo=dt.timezone.utc)) for r in top]
    assert got == want


def test_archive_round_trip_and_blind_append(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    path = str(tmp_path / "archive")
    source = [tuple(r) for r in read_table(spark, root, "webhook_log").select("seq", "received_at", "body").collect()]
    once = jobs.archive_payloads(spark, root, path=path)
    assert once.columns == ["seq", "received_at", "body"]
    assert Counter(tuple(r) for r in once.collect()) == Counter(source)
    twice = jobs.archive_payloads(spark, root, path=path)
    assert Counter(tuple(r) for r in twice.collect()) == Counter(source + source)
