"""Batch jobs that take landed feeds into the stored tables and write them.

Every job reads a source root and writes a target root with the same layout
(`<target>/<table>.parquet`), plus `<target>/rejects.parquet` for quarantined
payloads, items and rows. Parsed feeds are written once under
`<target>/_landed/` and read back, so each payload is parsed once however
many tables it feeds, and a lost executor recomputes from files rather than
from the raw JSON. A target must be a new folder: jobs never overwrite or
delete existing files, so a source is never rewritten while it is read and
a rerun cannot destroy an earlier result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions.periods import Period, as_date
from adtrail.operators import conversation_ids, erasure, identity, merges
from adtrail.plans import ingest
from adtrail.plans.attribution import attribution_report

from adtrail.sources import history, webhooks
from adtrail.sources.tables import load_tables, read_ad_spend, read_table, table_path, write_table

FEEDS = ("webhook_log", "history_pages", "order_feed", "insight_pages", "link_feed")
REPAIR_COUNTS = "pending long, resolved long, still_missing long"


def _stage(spark: SparkSession, df: DataFrame, target: str, name: str) -> DataFrame:
    """Write an intermediate result under the target and read it back (cuts lineage, parses once)."""
    path = f"{target}/_landed/{name}.parquet"
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_rejects(rejects: DataFrame, target: str) -> None:
    rejects.write.mode("append").parquet(table_path(target, "rejects"))


def write_ad_spend(spend: DataFrame, target: str) -> None:
    """Write ad spend partitioned by date, so a restatement rewrites only its dates."""
    spend.write.partitionBy("date").parquet(table_path(target, "ad_spend"))


def backfill_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load landed history into conversations, contacts and messages; returns the merged conversations.

    New threads are inserted whole; known ones take only the latest count and
    last time. Thread contacts not yet stored are added (no first_seen);
    embedded messages not yet stored are added, first arrival winning. No
    referral is made and no phone is detected. A rerun over the target gives
    the same tables.
    """
    pages = _stage(spark, history.parsed_pages(read_table(spark, source, "history_pages")), target, "history_pages")
    threads, thread_msgs, bad = ingest.shape_history_pages(pages)
    threads = _stage(spark, threads.drop("t"), target, "threads")
    thread_msgs = _stage(spark, thread_msgs, target, "thread_messages")
    stored = load_tables(spark, source)
    merged_threads = merges.upsert_threads(stored.threads, ingest.landed_threads(threads))
    contacts = merges.register_contacts(stored.contacts, ingest.thread_sightings(threads))
    messages, bad_msgs = merges.insert_messages(stored.chat_messages, ingest.history_candidates(thread_msgs))
    erased = erasure.read_erased(spark, source)
    if erased is not None:
        write_table(erased, target, erasure.LIST_NAME)
        merged_threads, contacts, messages = (
            erasure.forget_rows(rows, name, erased)
            for rows, name in ((merged_threads, "threads"), (contacts, "contacts"), (messages, "chat_messages"))
        )
    write_table(merged_threads, target, "threads")
    write_table(contacts, target, "contacts")
    write_table(messages, target, "chat_messages")
    write_rejects(bad.unionByName(_message_rejects(bad_msgs)), target)
    return read_table(spark, target, "threads")


def _message_rejects(bad_msgs: DataFrame) -> DataFrame:
    return bad_msgs.select(
        F.lit("messages").alias("feed"), F.col("arrival.seq").alias("seq"),
        F.concat_ws(":", "arrival.p1", "arrival.p2", "arrival.p3").alias("pos"),
        F.lit("message without id").alias("reason"), F.lit(None).cast("string").alias("detail"),
    )


def sync_window(as_of: dt.date | str | None = None, since=None, until=None) -> tuple[dt.date, dt.date]:
    """The dates to restate: since..until, or the three days ending the day before as_of (default today).

    Without `until` the range ends the day before as_of; without `since` it has three days.
    """
    day = as_date(as_of) if as_of is not None else dt.date.today()
    last = as_date(until) if until is not None else day - dt.timedelta(days=1)
    return as_date(since) if since is not None else last - dt.timedelta(days=2), last


def sync_ad_spend(spark: SparkSession, source: str, target: str, since=None, until=None, as_of=None) -> DataFrame:
    """Restate daily ad spend for a date range from the landed insight pages; returns the table.

    The stored table is first brought to its current columns. Per (ad, day)
    in the range the latest-arriving landed row wins; ads absent from the
    pages and all other dates keep their rows. Only the dates that landed rows
    touch are read, merged and written, as partitions of the new folder
    `target`; all others stay where they are stored.
    """
    if target.rstrip("/") == source.rstrip("/"):
        raise ValueError("target must be a new folder, not the source")
    first, last = sync_window(as_of, since, until)
    rows, bad = ingest.shape_insights(read_table(spark, source, "insight_pages"))
    in_range = rows.filter(F.col("date").between(F.lit(first), F.lit(last)))
    stored = read_ad_spend(spark, source)
    landed = _stage(spark, in_range, target, "insight_rows")
    touched = landed.select("date").distinct()
    write_ad_spend(merges.upsert_ad_spend(stored.join(touched, "date", "left_semi"), landed), target)
    write_rejects(bad, target)
    return stored.join(touched, "date", "left_anti").select(*schemas.AD_SPEND.fieldNames()).unionByName(_read_dates(spark, target))


def _read_dates(spark: SparkSession, root: str) -> DataFrame:
    """The dates of ad spend that are written under `root`, possibly none."""
    return spark.read.schema(schemas.AD_SPEND).parquet(table_path(root, "ad_spend")).select(*schemas.AD_SPEND.fieldNames())


def repair_conversation_ids(spark: SparkSession, source: str, target: str, as_of: dt.datetime | None = None, days: int = 7,
                            counts: Observation | None = None) -> DataFrame:
    """Fill missing conversation ids from the platform's lookup, write the messages and return them.

    `<target>/repair_counts.parquet` gets the numbers of the audit. They are
    taken while the two tables are written, without reading any again.
    `counts` gets still_missing.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    messages = read_table(spark, source, "chat_messages")
    looked, missing = Observation(), counts or Observation()
    hits = conversation_ids.pending_contacts(messages, as_of, days).join(
        conversation_ids.conversation_hits(read_table(spark, source, "conv_lookup")).withColumn("found", F.lit(1)), "psid", "left"
    )
    hits = _stage(spark, hits.observe(looked, F.count("*").alias("pending"), F.count("found").alias("resolved")), target, "conversation_hits")
    repaired = conversation_ids.fill_from_hits(messages, hits.where("hit is not null").select("psid", "hit"))
    write_table(repaired.observe(missing, F.count_if(F.col("conversation_id").isNull()).alias("still_missing")), target, "chat_messages")
    numbers = looked.get | missing.get
    spark.createDataFrame([(numbers["pending"], numbers["resolved"], numbers["still_missing"])], REPAIR_COUNTS).write.parquet(
        table_path(target, "repair_counts")
    )
    return read_table(spark, target, "chat_messages")


def raw_to_roas(spark: SparkSession, source: str, target: str, period: Period, feeds_root: str | None = None) -> DataFrame:
    """Merge every landed feed into the six stored tables, write them, and report ROAS per ad.

    messages: live and history, first arrival wins; referrals: every click
    appended; contacts: new senders, thread contacts and psids of staff links,
    as whichever arrives first creates them, with the latest link's name and
    each phone as the arrival-ordered identity fold gives; orders: last write wins; spend:
    latest row per ad and day (after bringing the table to its current
    columns); threads: history merge. Rejects are quarantined. Contacts that
    were erased from the source tables stay out. `feeds_root` is the folder of
    the landed feeds if they are not in `source`.
    """
    feeds = {name: read_table(spark, feeds_root or source, name) for name in FEEDS}
    payloads = _stage(spark, webhooks.parsed_payloads(feeds["webhook_log"]), target, "webhook_payloads")
    pages = _stage(spark, history.parsed_pages(feeds["history_pages"]), target, "history_pages")
    landed = ingest.read_landed(feeds, payloads, pages)
    clicks = _stage(spark, landed.clicks, target, "clicks")
    live = _stage(spark, landed.live_messages, target, "live_messages")
    threads = _stage(spark, landed.threads.drop("t"), target, "threads")
    thread_msgs = _stage(spark, landed.thread_messages, target, "thread_messages")
    items = _stage(spark, landed.order_items, target, "order_items")
    spend_rows = _stage(spark, landed.insight_rows, target, "insight_rows")
    link_rows = _stage(spark, landed.links, target, "links")
    stored = load_tables(spark, source)
    erased = erasure.read_erased(spark, source)
    if erased is not None:
        live = erasure.forget_events(live, erased)

    candidates = ingest.live_candidates(live).unionByName(ingest.history_candidates(thread_msgs))
    messages, bad_msgs = merges.insert_messages(stored.chat_messages, candidates)
    referrals = merges.append_referrals(spark, stored.ad_referrals, ingest.new_clicks(clicks))
    sightings = (
        ingest.click_sightings(clicks).unionByName(ingest.message_sightings(live))
        .unionByName(ingest.thread_sightings(threads))
    )
    registered = merges.register_contacts(stored.contacts, sightings.unionByName(ingest.link_sightings(link_rows)))
    registered = identity.name_by_links(registered, link_rows)
    phones = identity.resolve_identity(
        stored.contacts, sightings.select("psid", "arrival"), link_rows,
        identity.chat_phone_evidence(live), identity.order_phone_evidence(items),
    ).withColumnRenamed("phone", "resolved_phone")
    contacts = registered.join(phones, "psid", "left").select(
        *[F.col("resolved_phone").alias("phone") if c == "phone" else F.col(c) for c in schemas.CONTACTS.fieldNames()]
    )
    orders = merges.upsert_orders(stored.shop_orders, items)
    spend = merges.upsert_ad_spend(stored.ad_spend, spend_rows)
    merged_threads = merges.upsert_threads(stored.threads, ingest.landed_threads(threads))
    if erased is not None:
        write_table(erased, target, erasure.LIST_NAME)
        messages = erasure.forget_rows(messages, "chat_messages", erased)
        referrals = erasure.forget_rows(referrals, "ad_referrals", erased)
        contacts = erasure.forget_rows(contacts, "contacts", erased)
        orders = erasure.blank_orders(orders, contacts, erased)
        merged_threads = erasure.forget_rows(merged_threads, "threads", erased)

    write_table(messages, target, "chat_messages")
    write_table(referrals, target, "ad_referrals")
    write_table(contacts, target, "contacts")
    write_table(orders, target, "shop_orders")
    write_ad_spend(spend, target)
    write_table(merged_threads, target, "threads")
    write_rejects(landed.rejects.unionByName(_message_rejects(bad_msgs)), target)
    return attribution_report(load_tables(spark, target), period)


def erase_contacts(spark: SparkSession, source: str, target: str, psids: DataFrame) -> DataFrame:
    """Write the tables of `source` without the contacts in `psids` (one column); returns counts per table.

    A contact's clicks, threads and messages go with it, replies to it included.
    Its orders stay, without psid and phone. `<target>/erased.parquet` lists who
    was erased, and every job that loads feeds into `target` respects it.
    The result has table_name, removed, blanked (rows that lost a value) and remaining.
    """
    stored = load_tables(spark, source)
    write_table(erasure.list_erased(psids, stored, erasure.read_erased(spark, source)), target, erasure.LIST_NAME)
    erased = erasure.read_erased(spark, target)
    counts = {name: Observation() for name in (*erasure.GOES_BY, "shop_orders")}
    for name in erasure.GOES_BY:
        write_table(erasure.forget_rows(getattr(stored, name), name, erased, counts[name]), target, name)
    remaining = read_table(spark, target, "contacts")
    write_table(erasure.blank_orders(stored.shop_orders, remaining, erased, counts["shop_orders"]), target, "shop_orders")
    write_ad_spend(stored.ad_spend, target)
    rows = [(name, *(seen.get[k] for k in ("removed", "blanked", "remaining"))) for name, seen in counts.items()]
    return spark.createDataFrame(rows, "table_name string, removed long, blanked long, remaining long")


def archive_payloads(spark: SparkSession, webhook_log: DataFrame, path: str) -> DataFrame:
    """Append raw deliveries as UTF-8 JSON lines (seq, received_at ISO UTC, body), then read the archive.

    Appending is blind: a second run appends every row again.
    """
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
    webhook_log.select("seq", "received_at", "body").write.mode("append") \
        .option("timestampFormat", fmt).option("ignoreNullFields", "false").json(path)
    return read_archive(spark, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ENVELOPE).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").json(path)


def persist_evolved_ad_spend(spark: SparkSession, source: str, target: str,
                             migrated_at: dt.datetime | None = None) -> DataFrame:
    """Bring ad spend to its current columns and, when any was missing, write it to `target`."""
    raw = spark.read.parquet(table_path(source, "ad_spend"))
    missing = [c for c in schemas.AD_SPEND_LATER_COLUMNS if c not in raw.columns]
    evolved = read_ad_spend(spark, source, migrated_at or dt.datetime.now(dt.timezone.utc))
    if not missing:
        return evolved
    write_ad_spend(evolved, target)
    return read_ad_spend(spark, target)


