"""Erasing contacts against a plain reading of the rules, and loading old feeds again afterwards."""

import os

import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.functions.periods import Period
from adtrail.plans import pipelines
from adtrail.sources.tables import load_tables, read_table
from tests.oracle import rows_of

TABLES = ("contacts", "chat_messages", "ad_referrals", "threads", "shop_orders")


def plainly_erased(tables, asked):
    """{table: rows left}, and {table: (removed, blanked)}, from lists of dicts."""
    talks = {r["conversation_id"] for t in ("threads", "chat_messages") for r in tables[t] if r["psid"] in asked} - {None}
    left = {t: [r for r in tables[t] if r["psid"] not in asked] for t in TABLES[:4]}
    left["chat_messages"] = [r for r in left["chat_messages"] if r["conversation_id"] not in talks]
    phones = {r["phone"] for r in tables["contacts"] if r["psid"] in asked} - {None, ""} - {r["phone"] for r in left["contacts"]}
    left["shop_orders"] = []
    for r in tables["shop_orders"]:
        if r["psid"] in asked:
            r = r | {"psid": None, "phone": None}
        elif r["phone"] in phones:
            r = r | {"phone": None}
        left["shop_orders"].append(r)
    counts = {t: (len(tables[t]) - len(left[t]), 0, len(left[t])) for t in TABLES}
    blanked = sum(a != b for a, b in zip(tables["shop_orders"], left["shop_orders"]))
    counts["shop_orders"] = (0, blanked, len(left["shop_orders"]))
    return left, counts


def dicts(spark, root):
    return {t: [r.asDict() for r in read_table(spark, root, t).collect()] for t in TABLES}


def some_psids(tables):
    """Contacts with orders, with shared phones, with threads, and ids that only messages have."""
    buyers = sorted({r["psid"] for r in tables["shop_orders"]} - {None})[:5]
    phones = sorted({r["phone"] for r in tables["shop_orders"]} - {None, ""})
    callers = sorted(r["psid"] for r in tables["contacts"] if r["phone"] in phones)[:15]
    talkers = sorted({r["psid"] for r in tables["threads"]} - {None})[:10]
    return [*buyers, *callers, *talkers, *sorted({r["psid"] for r in tables["chat_messages"]} - {None})[:3]]


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_erased_contacts_leave_every_table_and_stay_out(spark, data_dir, tmp_path, part):
    source, once, twice, again = os.path.join(data_dir, part), *(str(tmp_path / name) for name in ("once", "twice", "again"))
    before = dicts(spark, source)
    asked = some_psids(before)
    want, counts = plainly_erased(before, set(asked))
    found = jobs.erase_contacts(spark, source, [*asked, *asked, "nobody", None], target=once).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == counts
    assert counts["shop_orders"][1] and counts["contacts"][0] and counts["chat_messages"][0]
    for table in TABLES:
        assert sorted(map(repr, (r.asDict() for r in read_table(spark, once, table).collect()))) == sorted(map(repr, want[table]))

    second = jobs.erase_contacts(spark, once, asked, target=twice).collect()
    assert {r[0]: tuple(r)[1:] for r in second} == {t: (0, 0, n) for t, (_, _, n) in counts.items()}

    pipelines.raw_to_roas(spark, twice, again, Period.of("2026-06-01", "2026-06-30"), feeds_root=source)
    whole = pipelines.raw_to_roas(spark, source, str(tmp_path / "whole"), Period.of("2026-06-01", "2026-06-30"))
    assert whole is not None
    loaded, everything = load_tables(spark, again), load_tables(spark, str(tmp_path / "whole"))
    for table in TABLES:
        assert getattr(loaded, table).where(F.col("psid").isin(asked)).count() == 0
    others = ~F.col("psid").isin(asked)
    assert rows_of(loaded.contacts) == rows_of(everything.contacts.where(others))
    assert loaded.shop_orders.count() == everything.shop_orders.count()
    kept = loaded.ad_referrals.drop("id")
    assert rows_of(kept) == rows_of(everything.ad_referrals.where(others | F.col("psid").isNull()).drop("id"))


def test_nobody_is_erased_from_empty_tables(spark, tmp_path):
    root = str(tmp_path / "empty")
    jobs.init_tables(spark, root).collect()
    found = jobs.erase_contacts(spark, root, ["a"], target=str(tmp_path / "out")).collect()
    assert {tuple(r) for r in found} == {(t, 0, 0, 0) for t in TABLES}
