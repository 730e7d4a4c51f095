"""The filter audit against a plain walk through every order. All texts are made up for the tests."""

import itertools
import random
import re

import pytest

from adtrail.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, `row` int"


def fails(docs):
    """Per row, the letters of the filters that it fails."""
    firsts = {}
    for i, text, *_ in docs:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    out = []
    for i, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({
            name
            for name, failed in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": i is not None and firsts[text] < i,
            }.items()
            if failed
        })
    return out


def walked(docs, labels):
    marks = {}
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (False, False))
        marks[i] = (good or quality == 1, bad or toxic == 1)
    rows = [(d[2] or "", f, *(marks.get(d[0], (False, False)) if d[0] is not None else (False, False))) for d, f in zip(docs, fails(docs))]
    out, totals = {}, {}
    for order in itertools.permutations("ABCDE"):
        for part in {r[0] for r in rows}:
            left = own = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failed = sum(name in r[1] for r in own)
                totals[part, name] = totals.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failed - len(gone), sum(r[1] == {name} for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone),
                ]
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def invented():
    rnd = random.Random(5)
    docs = [(None, "no id", "en", "x", 1), (None, "no id", None, "x", 1), (1, None, "en", None, None), (2, "", "en", None, None), (3, "É \x1c", "en", None, None)]
    for i in range(4, 120):
        words = [f"w{rnd.randrange(40 if i % 3 else 5000)}" for _ in range(rnd.choice([1, 150, 199, 200, 260]))]
        text = rnd.choice([" ", "\n\t", " \x0b "]).join(words) + rnd.choice(["", " #", " A", "ABC " * 60])
        docs.append((i, text, rnd.choice(["en", "de", "", None]), "y", i))
    docs += [(i + 500, docs[rnd.randrange(5, 20)][1], rnd.choice(["en", "de"]), "y", 0) for i in range(60)] + [docs[7], docs[7]]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in [*range(1, 90), 501, 502, 7, 7, None, 99999]]
    return docs, labels


def test_every_order_equals_a_plain_walk(spark):
    docs, labels = invented()
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(*filter_audit.failing_tables(spark.createDataFrame(docs, SCHEMA), labels=marks))
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in found.collect()}
    assert got == walked(docs, labels)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_no_rows_and_one_row_of_nulls(spark, rows):
    found = filter_audit.audit_filters(*filter_audit.failing_tables(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == 600 * len(rows)
    assert all(r["part"] == "" for r in found)
    assert {r["shapley"] for r in found if r["filter_order"][r["step"] - 1] == "A"} <= {120}
