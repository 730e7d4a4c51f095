"""Table creation, schema evolution, the history backfill and the metrics document."""

import datetime as dt
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from adtrail import jobs, schemas
from adtrail.sources.tables import read_table


def test_init_tables_creates_only_what_is_absent(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "root")
    os.makedirs(root)
    present = ["contacts", "chat_messages", "ad_referrals"]
    for name in present:
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    first = {r.table_name: (r.created, r.rows) for r in jobs.init_tables(spark, root).collect()}
    assert set(first) == set(schemas.STORED_TABLES)
    for name in schemas.STORED_TABLES:
        created, count = first[name]
        assert created == (name not in present)
        assert count == (read_table(spark, source, name).count() if name in present else 0)
    again = {r.table_name: (r.created, r.rows) for r in jobs.init_tables(spark, root).collect()}
    assert again == {name: (False, count) for name, (_, count) in first.items()}
    assert read_table(spark, root, "threads").schema == schemas.THREADS
    for view in ("last_touch", "daily_coverage", "lifetime_attribution"):
        spark.sql(f"SELECT COUNT(*) FROM {view}").collect()


def test_evolve_adds_missing_columns_once(spark, tmp_path):
    root = str(tmp_path / "old")
    os.makedirs(root)
    # A made-up spend table from before the later columns existed.
    old = pa.table({
        "ad_id": ["a1", "a2"], "date": [dt.date(2026, 6, 1), dt.date(2026, 6, 2)],
        "spend": pa.array([100, 200], pa.decimal128(14, 0)), "impressions": [10, 20],
    })
    pq.write_table(old, os.path.join(root, "ad_spend.parquet"))
    when = dt.datetime(2026, 7, 1, 6, 0)
    out = jobs.evolve_ad_spend(spark, root, migrated_at=when, target=str(tmp_path / "new"))
    assert out.columns == schemas.AD_SPEND.fieldNames()
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("a1", dt.date(2026, 6, 1), 100, 10, None, None, None, None, when),
        ("a2", dt.date(2026, 6, 2), 200, 20, None, None, None, None, when),
    ]
    again = jobs.evolve_ad_spend(spark, str(tmp_path / "new"), target=str(tmp_path / "newer"))
    assert sorted(tuple(r) for r in again.collect()) == got


def test_metrics_document_matches_metrics(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    doc = json.loads(jobs.export_metrics(spark, root, folder=str(tmp_path / "m")).first().document)
    metrics = jobs.inbox_metrics(spark, root).first().asDict()
    assert {k: doc[k] for k in metrics} == metrics
    by_ad = sorted((r.ad_id or "", r.conversations) for r in jobs.conversations_by_ad(spark, root).collect())
    assert sorted((a["ad_id"] or "", a["conversations"]) for a in doc["by_ad"]) == by_ad
    counts = [a["conversations"] for a in doc["by_ad"]]
    assert counts == sorted(counts, reverse=True)
