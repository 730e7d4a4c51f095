"""Reply times, time to order, product combos and budget advice against plain readings of their rules. Rows are made up."""

import collections
import datetime as dt
import decimal
import itertools
import statistics
import unicodedata

import numpy as np
import pandas as pd
import pytest

from adtrail import jobs, schemas
from adtrail.plans import budgets, buyers, response
from adtrail.sources.tables import read_table

START = dt.datetime(2026, 3, 30, 16)
ZONE = dt.timedelta(hours=7)


def shop(spark, rows):
    """(order_id, phone, psid, revenue, products, hours after START)."""
    full = [(o, p, s, None if r is None else decimal.Decimal(r), g, None, None if h is None else START + dt.timedelta(hours=h), None) for o, p, s, r, g, h in rows]
    return spark.createDataFrame(full, schemas.SHOP_ORDERS)


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_time_to_order_of_the_tables(spark, data_dir, part):
    root = f"{data_dir}/{part}"
    orders = [tuple(r) for r in read_table(spark, root, "shop_orders").where("ordered_at is not null").select("psid", "phone", "ordered_at").collect()]
    phones, by_psid, by_phone = collections.defaultdict(set), collections.defaultdict(list), collections.defaultdict(list)
    for psid, phone in read_table(spark, root, "contacts").select("psid", "phone").collect():
        phones[psid].add(phone)
    for psid, phone, at in orders:
        if psid is not None:
            by_psid[psid].append(at)
        elif phone:
            by_phone[phone].append(at)
    end, spans = max(at for _, _, at in orders), collections.defaultdict(list)
    for r in jobs.first_touch(spark, root).collect():
        if None not in (r["psid"], r["ad_id"], r["referred_at"]) and r["referred_at"] <= end:
            own = by_psid[r["psid"]] + [at for phone in phones[r["psid"]] for at in by_phone.get(phone, [])]
            later = [at for at in own if at >= r["referred_at"]]
            spans[r["ad_id"]].append((((min(later) if later else end) - r["referred_at"]).days, bool(later)))
    want = {}
    for ad, seen in spans.items():
        left = 1
        for day in sorted({d for d, bought in seen if bought}):
            risk, won = sum(d >= day for d, _ in seen), sum(d == day and b for d, b in seen)
            left *= 1 - won / risk
            want[ad, day] = (risk, won, pytest.approx(1 - left, abs=1e-12))
    assert {(r["ad_id"], r["day_no"]): tuple(r)[2:] for r in jobs.time_to_order(spark, root).collect()} == want and want


def combos(lists, one_in):
    names = [{unicodedata.normalize("NFC", p).lower().strip() for p in (text or "").split(",")} - {""} for text in lists]
    baskets = [b for b in names if b]
    held = collections.Counter(c for b in baskets for k in range(1, len(b) + 1) for c in itertools.combinations(sorted(b), k))
    n = len(baskets)
    return {
        ", ".join(c): (m, m / n, pytest.approx(m / n / np.prod([held[(x,)] / n for x in c])))
        for c, m in held.items() if len(c) > 1 and m * one_in >= n
    }


def test_combos_of_any_size_and_spelling(spark):
    lists = ["a,b,c", "C, B ,a,,A", "é,b", "é ,B", "b", None, " , ", "z,y,x,w", "a,c", "b,é,a"] + ["d"] * 2
    for one_in in (1, 2, 5, 10):
        found = buyers.frequent_combos(shop(spark, [(str(i), None, None, 1, p, 0) for i, p in enumerate(lists)]), one_in)
        assert {r["combo"]: tuple(r)[1:] for r in found.collect()} == combos(lists, one_in)
    assert buyers.frequent_combos(shop(spark, [("1", None, None, 1, None, 0)])).collect() == []


def test_combos_of_the_tables(spark, data_dir):
    lists = [r[0] for r in read_table(spark, f"{data_dir}/sf0.01", "shop_orders").select("products").collect()]
    short = [text for text in lists if (text or "").count(",") < 12]
    rows = [(str(i), None, None, 1, p, 0) for i, p in enumerate(short)]
    assert {r["combo"]: tuple(r)[1:] for r in buyers.frequent_combos(shop(spark, rows)).collect()} == combos(short, 100)


def test_ranges_hold_nine_of_ten_outcomes(spark):
    amounts = {"few": [100.0], "some": [10.0, 10.0, 30.0, -5.0], "many": [float(i % 50) for i in range(3000)]}
    found = budgets.revenue_ranges(spark.createDataFrame([(ad, r) for ad, rs in amounts.items() for r in rs], "ad_id string, revenue double"))
    rng = np.random.default_rng(1)
    for r in found.collect():
        totals = rng.poisson(1, (20_000, len(amounts[r["ad_id"]]))) @ np.array(amounts[r["ad_id"]])
        for value, least, most in ((r["low"], 0.03, 0.07), (r["high"], 0.93, 0.97)):
            assert (totals < value).mean() <= most and (totals <= value).mean() >= least


def test_only_ads_that_reach_into_other_tasks_leave_as_totals():
    rows = pd.DataFrame([(f"ad {i:03}", float(r), 2) for i in range(300) for r in range(1, 4)], columns=["ad_id", "revenue", "n"])
    found = pd.concat(budgets._drawn(iter([rows[:400], rows[400:401], rows[401:]])))
    assert sorted(found["ad_id"]) == sorted(rows["ad_id"].unique())
    assert set(found[found["totals"].notna()]["ad_id"]) == {"ad 000", "ad 299"}
    assert found["range"].notna().sum() == 298


def test_ranges_are_the_same_over_any_number_of_tasks(spark):
    rows = [("large", float(r)) for r in range(1, 2000)] + [(f"small {i}", float(r)) for i in range(40) for r in range(i % 3 + 1)]
    credited, found = spark.createDataFrame(rows, "ad_id string, revenue double"), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for tasks in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
            found.append(sorted(map(tuple, budgets.revenue_ranges(credited).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 27


def test_advice_follows_the_report(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    report = {r["ad_id"]: r for r in jobs.attribution_report(spark, root).collect()}
    found = jobs.budget_advice(spark, root, target=2).collect()
    assert {r["ad_id"] for r in found} == {ad for ad, r in report.items() if r["spend"] > 0}
    average = float(sum(r["revenue"] for r in report.values())) / sum(r["orders"] for r in report.values())
    for r in found:
        assert (r["spend"], r["orders"], r["revenue"]) == tuple(report[r["ad_id"]][k] for k in ("spend", "orders", "revenue"))
        assert r["advice"] == ("scale" if r["low"] > 2 else "cut" if r["high"] < 2 else "keep")
        if r["orders"] == 0:
            assert (r["low"], r["high"]) == (0, pytest.approx(3 * average / float(r["spend"])))
        elif r["orders"] > 30:
            assert r["low"] < r["revenue"] / r["spend"] < r["high"]
    touched = collections.Counter(r["ad_id"] for r in jobs.last_touch(spark, root).collect() if r["psid"] is not None)
    assert all(r["contacts"] == touched[r["ad_id"]] for r in found)


def test_credit_per_contact_adds_up_to_the_report(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pairs = collections.Counter()
    for r in jobs.attribute_orders(spark, root).collect():
        pairs[r["credited_psid"]] += r["revenue"] or 0
    found = budgets.revenue_by_contact(read_table(spark, root, "shop_orders"), read_table(spark, root, "contacts")).collect()
    credited = {r["psid"]: r["revenue"] for r in found}
    assert all(credited[psid] == revenue for psid, revenue in pairs.items()) and pairs


def test_nothing_yet(spark):
    none = spark.createDataFrame([], schemas.AD_REFERRALS)
    assert response.time_to_order(none, spark.createDataFrame([], schemas.CONTACTS), shop(spark, [])).collect() == []
