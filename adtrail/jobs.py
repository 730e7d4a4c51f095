"""One function per named job, each taking (spark, root) plus optional parameters.

`root` is a folder holding the stored tables and landed feeds as
`<name>.parquet`. Report jobs return a lazy DataFrame; jobs that write take
their output folder from spark.checkpoint.dir (see adtrail.session).

The default report period is the last business month, 2026-06-01..2026-06-30,
in Asia/Ho_Chi_Minh (first-contact times still use all history); pass since/until
to report any other period; one bound alone leaves the other side open.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import phones
from adtrail.functions.periods import Period
from adtrail.operators import conversation_ids, erasure, identity, merges, people
from adtrail.operators import orders as order_ops
from adtrail.operators import touches
from adtrail.plans import attribution, budgets, buyers, coverage, dashboard, demand_model, gaps, inbox, ingest, journeys, outages, pipelines, response, value
from adtrail.session import new_workspace
from adtrail.sources import exports, history, insights, links, orders, tables, webhooks
from adtrail.sources.tables import load_tables, read_table
from adtrail.streaming import identity as identity_streams
from adtrail.streaming import orders as order_streams
from adtrail.streaming import webhooks as webhook_streams

DEFAULT_SINCE = dt.date(2026, 6, 1)
DEFAULT_UNTIL = dt.date(2026, 6, 30)


def _period(since, until) -> Period:
    return Period.from_bounds(since, until) or Period.of(DEFAULT_SINCE, DEFAULT_UNTIL)


def attribution_report(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    return attribution.attribution_report(load_tables(spark, root), _period(since, until))


def attribution_count_once(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    return attribution.attribution_report(load_tables(spark, root), _period(since, until), count_once=True)


def attribution_summary(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    return attribution.attribution_summary(attribution_report(spark, root, since, until))


def cost_per_acquisition(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    return attribution.cost_per_acquisition(attribution_report(spark, root, since, until))


def spend_by_ad(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    period = Period.from_bounds(since, until)
    return attribution.spend_by_ad(read_table(spark, root, "ad_spend"), period)


def new_contacts_by_ad(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    t = load_tables(spark, root)
    return inbox.new_contacts_by_ad(t.chat_messages, t.ad_referrals, _period(since, until))


def revenue_by_ad(spark: SparkSession, root: str, since=None, until=None, count_once: bool = False) -> DataFrame:
    return attribution.revenue_by_ad(load_tables(spark, root), _period(since, until), count_once)


def active_ads(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    return attribution.active_ads(load_tables(spark, root), _period(since, until))


def inbox_metrics(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    t = load_tables(spark, root)
    return inbox.inbox_metrics(t.chat_messages, t.ad_referrals, _period(since, until))


def conversations_by_ad(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    t = load_tables(spark, root)
    return inbox.conversations_by_ad(t.chat_messages, t.ad_referrals, _period(since, until))


def first_inbound(spark: SparkSession, root: str) -> DataFrame:
    return inbox.first_inbound(read_table(spark, root, "chat_messages"))


def last_touch(spark: SparkSession, root: str) -> DataFrame:
    return touches.last_touch(read_table(spark, root, "ad_referrals"))


def first_touch(spark: SparkSession, root: str) -> DataFrame:
    return touches.first_touch(read_table(spark, root, "ad_referrals"))


def first_touch_by_phone(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return touches.first_touch_by_phone(t.contacts, t.ad_referrals)


def attribute_orders(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return order_ops.attribute_orders(t.shop_orders, t.contacts, t.ad_referrals)


def match_orders_any_key(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return order_ops.match_orders_any_key(t.ad_referrals, t.contacts, t.shop_orders)


def daily_coverage(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    t = load_tables(spark, root)
    return coverage.daily_coverage(t.chat_messages, t.ad_referrals, tz)


def coverage_inbound_only(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    t = load_tables(spark, root)
    return coverage.daily_coverage(t.chat_messages, t.ad_referrals, tz, inbound_only=True)


def overall_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return coverage.overall_coverage(t.chat_messages, t.ad_referrals)


def contacts_by_last_touch(spark: SparkSession, root: str) -> DataFrame:
    return coverage.contacts_by_last_touch(read_table(spark, root, "ad_referrals"))


def attributed_contact_details(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return coverage.attributed_contact_details(t.ad_referrals, t.chat_messages)


def lifetime_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return coverage.lifetime_attribution(t.ad_referrals, t.contacts, t.shop_orders, t.ad_spend)


def capture_fidelity(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return coverage.capture_fidelity(t.chat_messages, t.ad_referrals, t.ad_spend)


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    return value.customer_value(read_table(spark, root, "shop_orders"))


def top_customers(spark: SparkSession, root: str, limit: int = 500) -> DataFrame:
    t = load_tables(spark, root)
    return value.top_customers(t.shop_orders, t.contacts, t.ad_referrals, limit)


def clv_by_first_ad(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return value.clv_by_first_ad(t.shop_orders, t.contacts, t.ad_referrals)


def daily_kpis(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    t = load_tables(spark, root)
    return dashboard.daily_kpis(t.chat_messages, t.ad_referrals, tz)


def demand_topics(spark: SparkSession, root: str, keywords=None, since=None, until=None) -> DataFrame:
    period = Period.from_bounds(since, until)
    return dashboard.demand_topics(spark, read_table(spark, root, "chat_messages"), keywords, period)


def recent_conversations(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    t = load_tables(spark, root)
    return dashboard.recent_conversations(t.chat_messages, t.ad_referrals, n)


def learn_demand_topics(spark: SparkSession, root: str, keywords: dict[str, list[str]] | None = None) -> DataFrame:
    return demand_model.learn_demand_topics(read_table(spark, root, "chat_messages"), keywords)


def attribution_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return gaps.attribution_gaps(t.shop_orders, t.contacts, t.ad_referrals, t.ad_spend)


def ad_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return journeys.ad_removal_effect(t.ad_referrals, t.contacts, t.shop_orders)


def products_by_ad(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    t = load_tables(spark, root)
    return buyers.products_by_ad(t.shop_orders, t.contacts, t.ad_referrals, Period.from_bounds(since, until))


def buyer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_cohorts(read_table(spark, root, "shop_orders"))


def frequent_combos(spark: SparkSession, root: str, one_in: int = 100) -> DataFrame:
    return buyers.frequent_combos(read_table(spark, root, "shop_orders"), one_in)


def time_to_order(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return response.time_to_order(t.ad_referrals, t.contacts, t.shop_orders)


def reply_times(spark: SparkSession, root: str) -> DataFrame:
    _, live, _ = webhooks.webhook_facts(read_table(spark, root, "webhook_log"))
    return response.reply_times(live, history.page_messages(read_table(spark, root, "history_pages")))


def budget_advice(spark: SparkSession, root: str, since=None, until=None, target: float = 1.0) -> DataFrame:
    return budgets.budget_advice(load_tables(spark, root), _period(since, until), target)


def unify_people(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = links.identity_links(read_table(spark, root, "link_feed"))
    return people.unify_people(read_table(spark, root, "contacts"), read_table(spark, root, "shop_orders"), accepted)


def webhook_outages(spark: SparkSession, root: str, gap_minutes: int = 60) -> DataFrame:
    log = read_table(spark, root, "webhook_log")
    return outages.webhook_outages(
        log, webhooks.webhook_events(log)[0], webhooks.extract_messages(log)[0],
        history.thread_messages(read_table(spark, root, "history_pages")), gap_minutes,
    )


# Feed readers: each returns the accepted rows and writes what it rejects to
# `rejects`, by default a fresh folder below spark.checkpoint.dir.

def _accepted(parts: tuple[DataFrame, DataFrame], job: str, rejects: str | None) -> DataFrame:
    rows, bad = parts
    bad.write.mode("append").parquet(rejects or f"{new_workspace(rows.sparkSession, job)}/rejects.parquet")
    return rows


def webhook_events(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    return _accepted(webhooks.webhook_events(read_table(spark, root, "webhook_log")), "webhook_events", rejects)


def extract_referrals(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    return _accepted(webhooks.extract_referrals(read_table(spark, root, "webhook_log")), "extract_referrals", rejects)


def extract_messages(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    return _accepted(webhooks.extract_messages(read_table(spark, root, "webhook_log")), "extract_messages", rejects)


def order_payloads(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    return _accepted(orders.order_payloads(read_table(spark, root, "order_feed")), "order_payloads", rejects)


def normalize_orders(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    return _accepted(orders.order_items(read_table(spark, root, "order_feed")), "normalize_orders", rejects).drop("received_at")


def identity_links(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    return _accepted(links.identity_links(read_table(spark, root, "link_feed")), "identity_links", rejects)


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    return links.normalize_link_phones(read_table(spark, root, "link_feed"))


def detect_phones(spark: SparkSession, root: str) -> DataFrame:
    return phones.detect_phones(read_table(spark, root, "chat_messages"))


def insight_rows(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    return _accepted(insights.insight_rows(read_table(spark, root, "insight_pages")), "insight_rows", rejects).drop("received_at")


def normalize_insights(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    raw, bad = insights.insight_rows(read_table(spark, root, "insight_pages"))
    rows, bad_rows = insights.normalize_insights(raw)
    return _accepted((rows, bad.unionByName(bad_rows)), "normalize_insights", rejects).drop("received_at")


def extract_action_counts(spark: SparkSession, root: str, action_type: str = insights.MESSAGING_ACTION) -> DataFrame:
    raw, _ = insights.insight_rows(read_table(spark, root, "insight_pages"))
    return insights.extract_action_counts(raw, action_type)


def conversation_threads(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    return _accepted(history.conversation_threads(read_table(spark, root, "history_pages")), "conversation_threads", rejects)


def thread_contacts(spark: SparkSession, root: str) -> DataFrame:
    return history.thread_contacts(read_table(spark, root, "history_pages"))


def thread_summaries(spark: SparkSession, root: str) -> DataFrame:
    return history.thread_summaries(read_table(spark, root, "history_pages"))


def thread_messages(spark: SparkSession, root: str) -> DataFrame:
    return history.thread_messages(read_table(spark, root, "history_pages"))


# Merges of the landed feeds into the stored tables. Each returns the merged
# table as a lazy DataFrame; plans.pipelines writes them.

def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _unerased(spark: SparkSession, root: str, name: str, merged: DataFrame) -> DataFrame:
    """The merged table `name` without contacts that were erased from the tables of `root`."""
    erased = erasure.read_erased(spark, root)
    if erased is None:
        return merged
    if name == "shop_orders":
        return erasure.blank_orders(merged, read_table(spark, root, "contacts"), erased)
    return erasure.forget_rows(merged, name, erased)


def register_contacts(spark: SparkSession, root: str) -> DataFrame:
    clicks, msgs, _ = ingest.shape_webhooks(_feed(spark, root, "webhook_log"))
    threads, _, _ = ingest.shape_history(_feed(spark, root, "history_pages"))
    sightings = ingest.click_sightings(clicks).unionByName(ingest.message_sightings(msgs)).unionByName(
        ingest.thread_sightings(threads)
    )
    return _unerased(spark, root, "contacts", merges.register_contacts(read_table(spark, root, "contacts"), sightings))


def insert_messages(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    _, msgs, _ = ingest.shape_webhooks(_feed(spark, root, "webhook_log"))
    _, thread_msgs, _ = ingest.shape_history(_feed(spark, root, "history_pages"))
    erased = erasure.read_erased(spark, root)
    if erased is not None:
        msgs = erasure.forget_events(msgs, erased)
    candidates = ingest.live_candidates(msgs).unionByName(ingest.history_candidates(thread_msgs))
    merged = _accepted(merges.insert_messages(read_table(spark, root, "chat_messages"), candidates), "insert_messages", rejects)
    return _unerased(spark, root, "chat_messages", merged)


def append_referrals(spark: SparkSession, root: str) -> DataFrame:
    clicks, _, _ = ingest.shape_webhooks(_feed(spark, root, "webhook_log"))
    return _unerased(spark, root, "ad_referrals", merges.append_referrals(spark, read_table(spark, root, "ad_referrals"), ingest.new_clicks(clicks)))


def upsert_orders(spark: SparkSession, root: str, counts: Observation | None = None) -> DataFrame:
    items, _ = ingest.shape_orders(_feed(spark, root, "order_feed"))
    return _unerased(spark, root, "shop_orders", merges.upsert_orders(read_table(spark, root, "shop_orders"), items, counts))


def upsert_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = ingest.shape_insights(_feed(spark, root, "insight_pages"))
    return merges.upsert_ad_spend(read_table(spark, root, "ad_spend"), rows)


def upsert_threads(spark: SparkSession, root: str) -> DataFrame:
    threads, _, _ = ingest.shape_history(_feed(spark, root, "history_pages"))
    return _unerased(spark, root, "threads", merges.upsert_threads(read_table(spark, root, "threads"), ingest.landed_threads(threads)))


def apply_links(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = links.identity_links(_feed(spark, root, "link_feed"))
    return _unerased(spark, root, "contacts", identity.apply_links(read_table(spark, root, "contacts"), accepted))


def fill_phones_from_chat(spark: SparkSession, root: str) -> DataFrame:
    _, msgs, _ = ingest.shape_webhooks(_feed(spark, root, "webhook_log"))
    return identity.fill_phones_from_chat(read_table(spark, root, "contacts"), msgs)


def fill_phones_from_orders(spark: SparkSession, root: str) -> DataFrame:
    items, _ = ingest.shape_orders(_feed(spark, root, "order_feed"))
    return identity.fill_phones_from_orders(read_table(spark, root, "contacts"), items)


def backfill_phones(spark: SparkSession, root: str, counts: Observation | None = None) -> DataFrame:
    t = load_tables(spark, root)
    return identity.backfill_phones(t.contacts, t.chat_messages, counts)


def resolve_identity(spark: SparkSession, root: str) -> DataFrame:
    clicks, msgs, _ = ingest.shape_webhooks(_feed(spark, root, "webhook_log"))
    threads, _, _ = ingest.shape_history(_feed(spark, root, "history_pages"))
    items, _ = ingest.shape_orders(_feed(spark, root, "order_feed"))
    accepted, _ = links.identity_links(_feed(spark, root, "link_feed"))
    sightings = (
        clicks.select("psid", "arrival").unionByName(msgs.select("psid", "arrival"))
        .unionByName(threads.filter(F.col("psid").isNotNull()).select("psid", "arrival"))
    )
    current = identity.resolve_identity(
        read_table(spark, root, "contacts"), sightings, accepted,
        identity.chat_phone_evidence(msgs), identity.order_phone_evidence(items),
    )
    return _unerased(spark, root, "contacts", current)


def pending_contacts(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    return conversation_ids.pending_contacts(read_table(spark, root, "chat_messages"), as_of, days)


def repair_conversation_ids(spark: SparkSession, root: str, as_of=None, days: int = 7, target: str | None = None) -> DataFrame:
    return pipelines.repair_conversation_ids(spark, root, target or new_workspace(spark, "repair_conversation_ids"), as_of, days)


def conversation_id_audit(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    return conversation_ids.conversation_id_audit(
        read_table(spark, root, "chat_messages"), read_table(spark, root, "conv_lookup"), as_of, days
    )


# Jobs that write. Without an explicit target they write to a fresh folder
# below spark.checkpoint.dir (see adtrail.session.new_workspace).

def backfill_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return pipelines.backfill_history(spark, root, target or new_workspace(spark, "backfill_history"))


def sync_ad_spend(spark: SparkSession, root: str, since=None, until=None, as_of=None,
                  target: str | None = None) -> DataFrame:
    return pipelines.sync_ad_spend(
        spark, root, target or new_workspace(spark, "sync_ad_spend"), since, until, as_of
    )


def raw_to_roas(spark: SparkSession, root: str, since=None, until=None, target: str | None = None) -> DataFrame:
    return pipelines.raw_to_roas(spark, root, target or new_workspace(spark, "raw_to_roas"), _period(since, until))


def erase_contacts(spark: SparkSession, root: str, psids: Iterable[str] | DataFrame = (), target: str | None = None) -> DataFrame:
    if not isinstance(psids, DataFrame):
        psids = spark.createDataFrame([(p,) for p in psids], "psid string")
    return pipelines.erase_contacts(spark, root, target or new_workspace(spark, "erase_contacts"), psids)


def init_tables(spark: SparkSession, root: str) -> DataFrame:
    return tables.init_tables(spark, root)


def evolve_ad_spend(spark: SparkSession, root: str, migrated_at=None, target: str | None = None) -> DataFrame:
    return pipelines.persist_evolved_ad_spend(
        spark, root, target or new_workspace(spark, "evolve_ad_spend"), migrated_at
    )


def archive_payloads(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    path = path or f"{new_workspace(spark, 'archive_payloads')}/archive"
    return pipelines.archive_payloads(spark, read_table(spark, root, "webhook_log"), path)


def export_attribution(spark: SparkSession, root: str, since=None, until=None, folder: str | None = None) -> DataFrame:
    period = _period(since, until)
    doc = exports.attribution_document(
        attribution.attribution_report(load_tables(spark, root), period), period.since, period.until, period.tz
    )
    exports.write_document(doc, folder or new_workspace(spark, "export_attribution"), "attribution")
    return doc


def export_metrics(spark: SparkSession, root: str, since=None, until=None, folder: str | None = None) -> DataFrame:
    period = _period(since, until)
    t = load_tables(spark, root)
    doc = exports.metrics_document(
        inbox.inbox_metrics(t.chat_messages, t.ad_referrals, period),
        inbox.conversations_by_ad(t.chat_messages, t.ad_referrals, period),
        period.since, period.until, period.tz,
    )
    exports.write_document(doc, folder or new_workspace(spark, "export_metrics"), "metrics")
    return doc


def export_clv(spark: SparkSession, root: str, limit: int = 500, folder: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    doc = exports.clv_document(value.top_customers(t.shop_orders, t.contacts, t.ad_referrals, limit))
    exports.write_document(doc, folder or new_workspace(spark, "export_clv"), "clv")
    return doc


# Streams. Each runs to the end of what has landed in `root` (availableNow),
# keeps its fact logs and checkpoint under `out` (default: a fresh folder below
# spark.checkpoint.dir; pass the same `out` again to continue a stream), and
# returns the table it maintains.

def stream_webhooks(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    return webhook_streams.stream_webhooks(spark, root, root, out or new_workspace(spark, "stream_webhooks"),
                                   max_files=max_files)


def stream_unique_messages(spark: SparkSession, root: str, out: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    return webhook_streams.stream_unique_messages(spark, root, out or new_workspace(spark, "stream_unique_messages"),
                                          max_files=max_files)


def stream_orders(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    return order_streams.stream_orders(spark, root, root, out or new_workspace(spark, "stream_orders"), max_files=max_files)


def apply_identity_links(spark: SparkSession, root: str, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    return identity_streams.apply_identity_links(spark, root, root, out or new_workspace(spark, "apply_identity_links"),
                                        max_files=max_files)


def stream_identity(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    return identity_streams.stream_identity(spark, root, root, out or new_workspace(spark, "stream_identity"),
                                   max_files=max_files)
