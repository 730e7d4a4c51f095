"""The end-to-end pipeline writes exactly what the single merges give, and reports over it."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.functions.periods import Period
from adtrail.plans import attribution, pipelines
from adtrail.sources.tables import load_tables, read_table
from tests.oracle import _norm, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def merged(request, spark, data_dir, tmp_path_factory):
    source = os.path.join(data_dir, request.param)
    target = str(tmp_path_factory.mktemp("pipeline") / "tables")
    period = Period.of("2026-06-01", "2026-06-30")
    report = pipelines.raw_to_roas(spark, source, target, period)
    return source, target, period, report


def test_tables_equal_single_merges(spark, merged):
    source, target, _, _ = merged
    assert rows_of(read_table(spark, target, "chat_messages")) == rows_of(jobs.insert_messages(spark, source))
    assert rows_of(read_table(spark, target, "ad_referrals")) == rows_of(jobs.append_referrals(spark, source))
    assert rows_of(read_table(spark, target, "shop_orders")) == rows_of(jobs.upsert_orders(spark, source))
    assert rows_of(read_table(spark, target, "threads")) == rows_of(jobs.upsert_threads(spark, source))
    spend_cols = ["ad_id", "date", "spend", "impressions", "clicks", "reach", "results_msg", "ad_name"]
    assert rows_of(read_table(spark, target, "ad_spend").select(*spend_cols)) == rows_of(
        jobs.upsert_ad_spend(spark, source).select(*spend_cols)
    )
    contacts = read_table(spark, target, "contacts")
    assert rows_of(contacts.select("psid", "phone")) == rows_of(jobs.resolve_identity(spark, source))
    # Staff links name contacts and create those that nothing else shows; all else is as first seen.
    linked = jobs.identity_links(spark, source)
    registered = jobs.register_contacts(spark, source)
    unlinked = registered.join(linked, "psid", "left_anti")
    assert rows_of(contacts.join(linked, "psid", "left_anti").drop("phone")) == rows_of(unlinked.drop("phone"))
    alone = jobs.apply_links(spark, source).join(registered, "psid", "left_anti")
    assert rows_of(contacts.join(registered, "psid", "left_anti")) == rows_of(alone)


def test_report_is_the_report_over_merged_tables(spark, merged):
    _, target, period, report = merged
    assert rows_of(report) == rows_of(attribution.attribution_report(load_tables(spark, target), period))


def test_rejects_are_kept(spark, merged):
    _, target, _, _ = merged
    rejects = spark.read.parquet(os.path.join(target, "rejects.parquet"))
    assert set(rejects.columns) >= {"feed", "seq", "pos", "reason"}
    assert rejects.filter(F.col("reason").isNull()).count() == 0


def test_target_must_be_new(spark, merged):
    source, target, period, _ = merged
    with pytest.raises(Exception):
        pipelines.raw_to_roas(spark, source, target, period)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
