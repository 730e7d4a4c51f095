"""People, outages, removal effects, cohorts and products against plain readings of their rules. Rows are made up."""

import collections
import datetime as dt
import decimal
import random
import unicodedata

import numpy as np
import pytest

from adtrail import jobs, schemas
from adtrail.operators.people import unify_people
from adtrail.plans import buyers, journeys, outages
from adtrail.sources.tables import read_table

START = dt.datetime(2026, 3, 30, 16)


def shop(spark, rows):
    """(order_id, phone, psid, revenue, products, hours after START)."""
    full = [(o, p, s, None if r is None else decimal.Decimal(r), g, None, None if h is None else START + dt.timedelta(hours=h), None) for o, p, s, r, g, h in rows]
    return spark.createDataFrame(full, schemas.SHOP_ORDERS)


def people(spark, rows):
    return spark.createDataFrame([(s, "facebook", "", None, p, None, None) for s, p in rows], schemas.CONTACTS)


def clicks(spark, rows):
    """(id, psid, ad_id, source, hours after START)."""
    full = [(i, s, None, None, a, None, src, None, None, None if h is None else START + dt.timedelta(hours=h), None) for i, s, a, src, h in rows]
    return spark.createDataFrame(full, schemas.AD_REFERRALS)


def grouped(pairs):
    """Identities joined by a plain search, as {(kind, identity): (person, psids, phones)}."""
    near = collections.defaultdict(set)
    for psid, phone in pairs:
        a, b = psid and ("psid", psid), phone and ("phone", phone)
        for x, y in ((a, b), (b, a)):
            if x:
                near[x] |= {y} if y else set()
    out = {}
    for node in near:
        group, todo = {node}, [node]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        psids, phones = (sorted(i for k, i in group if k == kind) for kind in ("psid", "phone"))
        out[node] = ((psids or phones)[0], len(psids), len(phones))
    return out


def test_people_over_a_long_chain_a_shared_phone_and_lone_ids(spark):
    pairs = [(f"p{i:03d}", f"{(i + j) % 150}") for i in range(120) for j in (0, 1)]
    pairs += [(f"q{i}", "shared") for i in range(300)] + [("alone", None), ("", "77777"), (None, ""), ("alone", None), (None, "p003")]
    third = len(pairs) // 3
    orders = shop(spark, [(str(i), p, s, 1, None, 0) for i, (s, p) in enumerate(pairs[:third])])
    link_rows = spark.createDataFrame(pairs[third : 2 * third], "psid string, phone string")
    got = unify_people(people(spark, pairs[2 * third :]), orders, link_rows).collect()
    assert {(r["kind"], r["identity"]): tuple(r)[2:] for r in got} == grouped(pairs)
    assert len(got) == len(grouped(pairs))


def test_no_outage_without_two_deliveries(spark):
    one = spark.createDataFrame([(START,), (START,)], "received_at timestamp")
    assert outages.delivery_gaps(one).count() == 0 == outages.delivery_gaps(one.limit(0)).count()


def removal(click_rows, contact_rows, order_rows):
    """The chain solved anew without each ad."""
    walks = collections.defaultdict(list)
    for i, psid, ad, source, at in click_rows:
        if source == "ADS" and None not in (psid, ad, at):
            walks[psid].append((at, i, ad))
    phones = collections.defaultdict(set)
    for psid, phone in contact_rows:
        phones[psid].add(phone or None)
    paths = []
    for psid, walk in walks.items():
        walk.sort()
        own = [h for _, p, s, _, _, h in order_rows if h is not None and h >= walk[0][0] and (s == psid if s is not None else p and p in phones[psid])]
        paths.append(([ad for at, _, ad in walk if not own or at <= min(own)], bool(own)))
    ads = sorted({ad for path, _ in paths for ad in path})
    steps = collections.Counter()
    for path, won in paths:
        steps.update(zip(["start", *path], [*path, "won" if won else "lost"]))

    def chance(gone=None):
        nodes = ["start", *ads]
        matrix, target = np.eye(len(nodes)), np.zeros(len(nodes))
        for (a, b), n in steps.items():
            share = n / sum(m for (x, _), m in steps.items() if x == a)
            if a != gone and b == "won":
                target[nodes.index(a)] += share
            elif a != gone and b in ads:
                matrix[nodes.index(a), nodes.index(b)] -= share
        return np.linalg.solve(matrix, target)[0]

    whole = chance() if ads else 0
    effects = {ad: 1 - chance(ad) / whole if whole > 0 else 0 for ad in ads}
    won, total = sum(w for _, w in paths), sum(effects.values())
    return {ad: (sum(ad in p for p, _ in paths), effects[ad], won * effects[ad] / total if total else 0) for ad in ads}


@pytest.mark.parametrize("seed", range(4))
def test_removal_effects_equal_a_chain_solved_per_ad(spark, seed):
    rnd = random.Random(seed)
    people_rows = [(f"p{i}", rnd.choice(["", None, "hot", f"{i % 20}"])) for i in range(60)]
    click_rows = [
        (i, rnd.choice([None, "x", *[f"p{k}" for k in range(50)]]), rnd.choice("ABCDEF") if i % 9 else None, rnd.choice(["ADS", "ADS", "ads", None]), rnd.choice([None, *range(40)]))
        for i in range(400)
    ]
    bought = 0 if seed == 3 else 60
    order_rows = [(str(i), rnd.choice(["", None, "hot", f"{i % 20}"]), rnd.choice([None, None, f"p{i}"]), 1, None, rnd.choice([None, *range(60)])) for i in range(bought)]
    found = journeys.ad_removal_effect(clicks(spark, click_rows), people(spark, people_rows), shop(spark, order_rows)).collect()
    want = removal(click_rows, people_rows, order_rows)
    assert {r["ad_id"] for r in found} == set(want)
    for row in found:
        assert tuple(row)[1:] == pytest.approx(want[row["ad_id"]], abs=1e-9)


def test_no_clicks_no_effects(spark):
    assert journeys.ad_removal_effect(clicks(spark, []), people(spark, []), shop(spark, [])).collect() == []


def test_cohorts_have_every_month(spark):
    # 16:00 UTC on 30 March is 23:00 in the business zone; 26 hours later it is April there.
    rows = [("1", "a", None, 100, None, 0), ("2", "a", None, None, None, 26), ("3", "a", None, -30, None, 24 * 70), ("4", "b", None, 5, None, 26),
            ("5", "", None, 9, None, 0), ("6", None, "p", 9, None, 0), ("7", "c", None, 9, None, None), ("8", "b", None, 7, None, 27)]
    got = [tuple(r) for r in buyers.buyer_cohorts(shop(spark, rows)).orderBy("cohort", "month_no").collect()]
    march, april = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    assert got == [
        (march, 0, 1, 1, 1, 100, 100), (march, 1, 1, 1, 1, 0, 100), (march, 2, 1, 0, 0, 0, 100), (march, 3, 1, 1, 1, -30, 70),
        (april, 0, 1, 1, 2, 12, 12), (april, 1, 1, 0, 0, 0, 12), (april, 2, 1, 0, 0, 0, 12),
    ]
    assert buyers.buyer_cohorts(shop(spark, [])).collect() == []


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_products_of_the_tables(spark, data_dir, part):
    root = f"{data_dir}/{part}"
    listed = {r[0]: r[1] for r in read_table(spark, root, "shop_orders").select("order_id", "products").collect()}
    groups = collections.defaultdict(lambda: [{}, set()])
    for r in jobs.attribute_orders(spark, root).collect():
        for part_text in (listed[r["order_id"]] or "").split(","):
            name = unicodedata.normalize("NFC", part_text).lower().strip()
            if name:
                group = groups[r["ad_id"], name]
                group[0][r["order_id"]] = r["revenue"] or 0
                group[1].add(r["credited_psid"])
    want = {k: (len(o), len(b), sum(o.values())) for k, (o, b) in groups.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.products_by_ad(spark, root).collect()} == want
