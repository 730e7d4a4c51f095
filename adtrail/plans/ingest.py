"""Landed feeds shaped for the merges: sightings, message candidates, clicks, items, rows.

Every shaped row carries `arrival` (see operators.arrival). Within one webhook
event the referral comes before the message (position 0 and 1).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.arrival import arrival
from adtrail.sources import history, insights, links, orders, webhooks


@dataclass(frozen=True)
class Landed:
    """The shaped rows of all landed feeds, and every reject met while reading them."""

    clicks: DataFrame
    live_messages: DataFrame
    threads: DataFrame
    thread_messages: DataFrame
    order_items: DataFrame
    insight_rows: DataFrame
    links: DataFrame
    rejects: DataFrame


def shape_webhooks(webhook_log: DataFrame, unique: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    return shape_webhook_payloads(webhooks.parsed_payloads(webhook_log, unique))


def shape_webhook_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clicks, messages and rejects from already parsed payloads (see webhooks.parsed_payloads)."""
    clicks, msgs, bad = webhooks.facts_of_events(*webhooks.events_of_payloads(payloads))
    clicks = clicks.withColumn("arrival", arrival("seq", "entry_pos", "event_pos", 0))
    msgs = msgs.withColumn("arrival", arrival("seq", "entry_pos", "event_pos", 1))
    return clicks, msgs, bad


def shape_history(history_pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return shape_history_pages(history.parsed_pages(history_pages))


def shape_history_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Threads, messages and rejects from already parsed pages (see history.parsed_pages)."""
    threads, msgs, bad = history.facts_of_pages(pages)
    threads = threads.withColumn("arrival", arrival("seq", "thread_pos"))
    msgs = msgs.withColumn("arrival", arrival("seq", "thread_pos", "message_pos"))
    return threads, msgs, bad


def shape_orders(order_feed: DataFrame, unique: bool = True) -> tuple[DataFrame, DataFrame]:
    items, bad = orders.order_items(order_feed, unique)
    return items.withColumn("arrival", arrival("seq", "item_pos")), bad


def shape_insights(insight_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    raw, bad_pages = insights.insight_rows(insight_pages)
    rows, bad_rows = insights.normalize_insights(raw)
    return rows.withColumn("arrival", arrival("seq", "row_pos")), bad_pages.unionByName(bad_rows)


def click_sightings(clicks: DataFrame) -> DataFrame:
    return clicks.select(
        "psid", F.lit("facebook").alias("platform"), "page_id", F.lit(None).cast("string").alias("name"),
        F.col("referred_at").alias("first_seen"), F.col("received_at").alias("created_at"), "arrival",
    )


def message_sightings(msgs: DataFrame) -> DataFrame:
    return msgs.select(
        "psid", "platform", "page_id", F.lit(None).cast("string").alias("name"),
        F.col("sent_at").alias("first_seen"), F.col("received_at").alias("created_at"), "arrival",
    )


def thread_sightings(threads: DataFrame) -> DataFrame:
    return threads.filter(F.col("psid").isNotNull()).select(
        "psid", "platform", "page_id", "name", F.lit(None).cast("timestamp").alias("first_seen"),
        F.col("received_at").alias("created_at"), "arrival",
    )


def link_sightings(links: DataFrame) -> DataFrame:
    return links.select(
        "psid", F.lit("facebook").alias("platform"), F.lit("").alias("page_id"), F.lit(None).cast("string").alias("name"),
        F.col("received_at").alias("first_seen"), F.col("received_at").alias("created_at"), arrival("seq").alias("arrival"),
    )


def live_candidates(msgs: DataFrame) -> DataFrame:
    return msgs.select(
        "message_id", F.lit(None).cast("string").alias("conversation_id"), "psid", "direction", "body",
        "sent_at", F.col("received_at").alias("created_at"), "arrival",
    )


def history_candidates(msgs: DataFrame) -> DataFrame:
    return msgs.select(
        "message_id", "conversation_id", "psid", "direction", "body", "sent_at",
        F.col("received_at").alias("created_at"), "arrival",
    )


def new_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.select(
        "psid", "page_id", "ad_id", "ref", "source", "type", "ctwa_clid", "referred_at",
        F.col("received_at").alias("created_at"), "arrival",
    )


def landed_threads(threads: DataFrame) -> DataFrame:
    return threads.select(
        "conversation_id", "psid", "page_id", "platform", "first_message_at", "last_message_at",
        "message_count", "received_at", "arrival",
    )


def read_landed(feeds: dict[str, DataFrame], webhook_payloads: DataFrame | None = None,
                history_pages: DataFrame | None = None) -> Landed:
    """Shape every landed feed in `feeds` (webhook_log, history_pages, order_feed, insight_pages, link_feed).

    `webhook_payloads` and `history_pages` may give those feeds already parsed
    (and staged), so that the outputs derived from them do not each parse again.
    """
    payloads = webhooks.parsed_payloads(feeds["webhook_log"]) if webhook_payloads is None else webhook_payloads
    clicks, live, bad_web = shape_webhook_payloads(payloads)
    pages = history.parsed_pages(feeds["history_pages"]) if history_pages is None else history_pages
    threads, thread_msgs, bad_hist = shape_history_pages(pages)
    items, bad_orders = shape_orders(feeds["order_feed"])
    rows, bad_insights = shape_insights(feeds["insight_pages"])
    accepted_links, bad_links = links.identity_links(feeds["link_feed"])
    rejects = bad_web.unionByName(bad_hist).unionByName(bad_orders).unionByName(bad_insights).unionByName(bad_links)
    return Landed(clicks, live, threads, thread_msgs, items, rows, accepted_links, rejects)
