"""Messaging webhook deliveries: flatten events, pick ad referrals, turn messages into rows.

A delivery is {"object", "entry": [{"id": page, "messaging": [event, ...]}]}.
Referral and message objects are parsed as string maps so that an empty
object {} can be told from a missing one and unknown keys are ignored;
nested objects arrive as JSON text and are parsed again where needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.sources.envelopes import is_parsed, non_blank, non_empty_map, parse_object, rejects, unique_envelopes

FEED = "webhook_log"
# Milliseconds of the years 1 to 9999; an event with any other timestamp has its arrival time.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
EVENT_COLUMNS = [
    "seq", "entry_pos", "event_pos", "received_at", "platform", "page_id", "psid", "event_at",
    "has_referral", "has_message", "has_postback",
]


def _parsed_events(webhook_log: DataFrame, unique: bool = True) -> tuple[DataFrame, DataFrame]:
    return events_of_payloads(parsed_payloads(webhook_log, unique))


def parsed_payloads(webhook_log: DataFrame, unique: bool = True) -> DataFrame:
    """seq, received_at and the payload parsed with its declared schema (`p`), one row per envelope.

    Parsing is the expensive step; stage or cache this result when several
    outputs are derived from it (see events_of_payloads).
    """
    return (unique_envelopes(webhook_log) if unique else webhook_log).select(
        "seq", "received_at", parse_object("body", schemas.WEBHOOK_PAYLOAD).alias("p")
    )


def events_of_payloads(env: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per messaging event with its payload `ev`, and the bodies that are not JSON objects."""
    bad = rejects(env.filter(~is_parsed("p")), FEED, "body is not a JSON object")
    entries = env.filter(is_parsed("p")).select(
        "seq", "received_at",
        F.when(F.col("p.object") == "instagram", F.lit("instagram")).otherwise(F.lit("facebook")).alias("platform"),
        F.posexplode("p.entry").alias("entry_pos", "entry"),
    )
    events = entries.select(
        "seq", "received_at", "platform", "entry_pos",
        F.col("entry.id").alias("page_id"),
        F.posexplode("entry.messaging").alias("event_pos", "ev"),
    )
    number = F.col("ev.timestamp").try_cast("double")
    stamp = F.when(number.between(*MILLIS_RANGE), number).try_cast("bigint")
    full = events.select(
        "seq", "entry_pos", "event_pos", "received_at", "platform", "page_id",
        F.col("ev.sender").getItem("id").alias("psid"),
        F.coalesce(F.timestamp_millis(F.when(stamp != 0, stamp)), F.col("received_at")).alias("event_at"),
        "ev",
    )
    return full, bad


def webhook_events(webhook_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per messaging event: (events, rejects). Bodies that are not JSON objects are rejected."""
    full, bad = _parsed_events(webhook_log)
    events = full.select(
        *EVENT_COLUMNS[:8],
        non_empty_map(F.col("ev.referral")).alias("has_referral"),
        non_empty_map(F.col("ev.message")).alias("has_message"),
        non_empty_map(F.col("ev.postback")).alias("has_postback"),
    )
    return events, bad


def _nested_map(m, key):
    return F.from_json(m.getItem(key), schemas.STRING_MAP)


def _chosen_referral():
    direct, in_message, in_postback = F.col("r_direct"), F.col("r_message"), F.col("r_postback")
    return (
        F.when(non_empty_map(direct), direct)
        .when(non_empty_map(in_message), in_message)
        .when(non_empty_map(in_postback), in_postback)
    )


REFERRAL_COLUMNS = [
    "seq", "entry_pos", "event_pos", "psid", "page_id", "ad_id", "ref", "source", "type", "ctwa_clid",
    "referred_at",
]


def extract_referrals(webhook_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ad clicks carried by events: (clicks, rejects).

    The chosen referral is the first non-empty of referral, message.referral,
    postback.referral; it yields a click only when its ad_id or ref is
    non-empty, so a non-empty referral with neither hides a later good one.
    """
    return _referrals(*_parsed_events(webhook_log), keep=REFERRAL_COLUMNS)


def _referrals(full: DataFrame, bad: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    # Each candidate referral is parsed once, in a one-row generator (a lateral
    # view) that the click filter below cannot be pushed beneath.
    staged = full.select(
        "*",
        F.inline(F.array(F.struct(
            F.col("ev.referral").alias("r_direct"),
            _nested_map(F.col("ev.message"), "referral").alias("r_message"),
            _nested_map(F.col("ev.postback"), "referral").alias("r_postback"),
        ))),
    )
    chosen = staged.select("*", _chosen_referral().alias("r"))
    clicks = chosen.filter(non_blank(F.col("r").getItem("ad_id")) | non_blank(F.col("r").getItem("ref")))
    out = clicks.select(
        "seq", "entry_pos", "event_pos", "psid", "page_id",
        *[F.col("r").getItem(k).alias(k) for k in ("ad_id", "ref", "source", "type", "ctwa_clid")],
        F.col("event_at").alias("referred_at"),
        "received_at", "platform",
    )
    no_sender = rejects(
        out.filter(F.col("psid").isNull()), FEED, "event without sender id",
        F.concat_ws(":", "entry_pos", "event_pos"),
    )
    return out.filter(F.col("psid").isNotNull()).select(*keep), bad.unionByName(no_sender)


MESSAGE_COLUMNS = ["seq", "entry_pos", "event_pos", "message_id", "psid", "direction", "body", "sent_at"]


def extract_messages(webhook_log: DataFrame, unique: bool = True) -> tuple[DataFrame, DataFrame]:
    """Message rows of events with a non-empty message: (messages, rejects).

    Id is message.mid, else nomid_<psid>_<epoch seconds>; echoes are 'out'
    and filed under the sender, which for an echo is the page. With
    unique=False copies of an envelope are not folded (for first-wins
    consumers, to which copies make no difference).
    """
    return _messages(*_parsed_events(webhook_log, unique), keep=MESSAGE_COLUMNS)


def _messages(full: DataFrame, bad: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    msg = F.col("ev.message")
    with_msg = full.filter(non_empty_map(msg))
    mid = msg.getItem("mid")
    out = with_msg.select(
        "seq", "entry_pos", "event_pos",
        F.when(non_blank(mid), mid).otherwise(
            F.concat(F.lit("nomid_"), F.col("psid"), F.lit("_"), F.unix_seconds("event_at").cast("string"))
        ).alias("message_id"),
        "psid",
        F.when(F.lower(msg.getItem("is_echo")) == "true", F.lit("out")).otherwise(F.lit("in")).alias("direction"),
        msg.getItem("text").alias("body"),
        F.col("event_at").alias("sent_at"),
        "received_at", "platform", "page_id",
        F.get_json_object("ev.recipient", "$.id").alias("recipient_id"),
    )
    no_sender = rejects(
        out.filter(F.col("psid").isNull()), FEED, "event without sender id",
        F.concat_ws(":", "entry_pos", "event_pos"),
    )
    return out.filter(F.col("psid").isNotNull()).select(*keep), bad.unionByName(no_sender)


def facts_of_events(full: DataFrame, bad: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clicks and messages with envelope time and platform from parsed events: (clicks, messages, rejects)."""
    clicks, bad_clicks = _referrals(full, bad, keep=[*REFERRAL_COLUMNS, "received_at", "platform"])
    msgs, bad_msgs = _messages(full, bad.limit(0), keep=[*MESSAGE_COLUMNS, "received_at", "platform", "page_id", "recipient_id"])
    return clicks, msgs, bad_clicks.unionByName(bad_msgs)


def webhook_facts(webhook_log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clicks and messages with envelope time and platform: (clicks, messages, rejects)."""
    return facts_of_events(*_parsed_events(webhook_log))
