"""Learned demand topics and attribution gaps against plain readings of their rules. Rows are made up."""

import collections
import datetime as dt
import unicodedata

import pytest

from adtrail import jobs, schemas
from adtrail.plans.demand_model import learn_demand_topics
from adtrail.sources.tables import read_table


def fold(text):
    return unicodedata.normalize("NFC", text).lower()


def plain_label(text, keywords):
    found = [t for t, words in keywords.items() if any(w and fold(w) in fold(text) for w in words)]
    return found[0] if len(found) == 1 else None


def chat(spark, texts):
    rows = [(str(i), None, "p", "in", text, None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, ("out", None, "p", "out", "giá", None, None)], schemas.CHAT_MESSAGES)


def test_topics_with_few_or_no_labels(spark):
    texts = [None, "  \n", "", "👍", "GIÁ 1", "giá 1", *[f"giá {i}" for i in range(20)]]
    alone = {r["message_id"]: r for r in learn_demand_topics(chat(spark, texts), {"price": ["Giá", ""], "none": []}).collect()}
    assert sorted(alone, key=int) == [str(i) for i in range(3, len(texts))]
    assert {(r["topic"], r["confidence"]) for r in alone.values()} == {("price", 1.0)}
    assert alone["3"]["label"] is None and alone["4"]["label"] == "price" and tuple(alone["4"])[1:] == tuple(alone["5"])[1:]
    unknown = learn_demand_topics(chat(spark, texts), {}).collect()
    assert {(r["label"], r["topic"], r["confidence"]) for r in unknown} == {(None, None, None)}


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_gaps_of_the_tables(spark, data_dir, part):
    root = f"{data_dir}/{part}"
    touches = {r["psid"]: r["ad_id"] for r in jobs.last_touch(spark, root).collect() if r["psid"] is not None}
    callers = collections.defaultdict(set)
    for r in read_table(spark, root, "contacts").collect():
        callers[r["phone"]].add(r["psid"])
    paid = {r[0] for r in read_table(spark, root, "ad_spend").select("ad_id").collect()}
    want = collections.defaultdict(lambda: [0, 0])
    traced = set()
    for r in read_table(spark, root, "shop_orders").collect():
        owners = {r["psid"]} if r["psid"] is not None else callers[r["phone"]] if r["phone"] is not None else set()
        ads = {touches[p] for p in owners if p in touches}
        reason = (
            "no_key" if r["psid"] is None and r["phone"] is None else "unknown_contact" if not owners else "no_click" if not ads
            else "no_ad_id" if ads == {None} else "traced" if ads & paid else "no_spend"
        )
        local = r["ordered_at"] and (r["ordered_at"] + dt.timedelta(hours=7)).date().replace(day=1)
        want[local, reason][0] += 1
        want[local, reason][1] += r["revenue"] or 0
        traced |= {r["order_id"]} if reason in ("no_ad_id", "no_spend", "traced") else set()
    assert {(r[0], r[1]): [r[2], r[3]] for r in jobs.attribution_gaps(spark, root).collect()} == dict(want)
    assert traced == {r["order_id"] for r in jobs.attribute_orders(spark, root).collect()}
