"""Declared schemas of the stored tables and the landed payloads.

Stored tables are always read with these schemas; JSON payloads are parsed with
them and never inferred. Ids and phones are strings (leading zeros matter),
money is whole currency units in decimal(14,0), times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(14, 0)
MONEY_SUM = DecimalType(24, 0)
RATIO = DecimalType(20, 2)
PCT = DecimalType(5, 1)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, L, I, B = StringType(), TimestampType(), LongType(), IntegerType(), BooleanType()

CONTACTS = _struct(
    ("psid", S), ("platform", S), ("page_id", S), ("name", S), ("phone", S),
    ("first_seen", TS), ("created_at", TS),
)
CHAT_MESSAGES = _struct(
    ("message_id", S), ("conversation_id", S), ("psid", S), ("direction", S), ("body", S),
    ("sent_at", TS), ("created_at", TS),
)
AD_REFERRALS = _struct(
    ("id", L), ("psid", S), ("conversation_id", S), ("page_id", S), ("ad_id", S), ("ref", S),
    ("source", S), ("type", S), ("ctwa_clid", S), ("referred_at", TS), ("created_at", TS),
)
SHOP_ORDERS = _struct(
    ("order_id", S), ("phone", S), ("psid", S), ("revenue", MONEY), ("products", S),
    ("branch", S), ("ordered_at", TS), ("created_at", TS),
)
# The first four columns are the original table; the rest were added later
# (see evolve_ad_spend).
AD_SPEND = _struct(
    ("ad_id", S), ("date", DateType()), ("spend", MONEY), ("impressions", L),
    ("clicks", L), ("reach", L), ("results_msg", L), ("ad_name", S), ("synced_at", TS),
)
AD_SPEND_LATER_COLUMNS = ("clicks", "reach", "results_msg", "ad_name", "synced_at")
THREADS = _struct(
    ("conversation_id", S), ("psid", S), ("page_id", S), ("platform", S),
    ("first_message_at", TS), ("last_message_at", TS), ("message_count", I),
    ("is_new_contact", B), ("created_at", TS),
)

STORED_TABLES = {
    "contacts": CONTACTS,
    "chat_messages": CHAT_MESSAGES,
    "ad_referrals": AD_REFERRALS,
    "shop_orders": SHOP_ORDERS,
    "ad_spend": AD_SPEND,
    "threads": THREADS,
}
TABLE_KEYS = {
    "contacts": ["psid"],
    "chat_messages": ["message_id"],
    "ad_referrals": ["id"],
    "shop_orders": ["order_id"],
    "ad_spend": ["ad_id", "date"],
    "threads": ["conversation_id"],
}

# Landed feeds: an envelope around the raw JSON text, in one arrival order (seq).
ENVELOPE = _struct(("seq", L), ("received_at", TS), ("body", S))
FEEDS = {
    "webhook_log": ENVELOPE,
    "order_feed": ENVELOPE,
    "link_feed": ENVELOPE,
    "insight_pages": _struct(("seq", L), ("received_at", TS), ("account_id", S), ("body", S)),
    "history_pages": _struct(
        ("seq", L), ("received_at", TS), ("page_id", S), ("platform", S), ("body", S)
    ),
    "conv_lookup": _struct(("page_rank", I), ("psid", S), ("pos", I), ("conversation_id", S)),
}

# Referral and message objects are maps so that {} can be told from an object
# carrying only unknown keys.
STRING_MAP = MapType(S, S)
WEBHOOK_EVENT = StructType([
    StructField("sender", MapType(S, S)),
    StructField("recipient", S),
    StructField("timestamp", S),
    StructField("referral", STRING_MAP),
    StructField("message", STRING_MAP),
    StructField("postback", MapType(S, S)),
])
WEBHOOK_PAYLOAD = StructType([
    StructField("object", S),
    StructField("entry", ArrayType(StructType([
        StructField("id", S),
        StructField("messaging", ArrayType(WEBHOOK_EVENT)),
    ]))),
])

HISTORY_PAGE = StructType([
    StructField("data", ArrayType(StructType([
        StructField("id", S),
        StructField("updated_time", S),
        StructField("message_count", S),
        StructField("participants", StructType([
            StructField("data", ArrayType(StructType([StructField("id", S), StructField("name", S)])))
        ])),
        StructField("messages", StructType([
            StructField("data", ArrayType(StructType([
                StructField("id", S),
                StructField("message", S),
                StructField("from", StructType([StructField("id", S)])),
                StructField("created_time", S),
            ])))
        ])),
    ])))
])

ACTION = StructType([StructField("action_type", S), StructField("value", S)])
INSIGHT_PAGE = StructType([
    StructField("data", ArrayType(StructType([
        StructField("ad_id", S), StructField("ad_name", S), StructField("date_start", S),
        StructField("spend", S), StructField("impressions", S), StructField("clicks", S),
        StructField("reach", S), StructField("actions", ArrayType(ACTION)),
    ])))
])
