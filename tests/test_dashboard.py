import unicodedata


def test_folding_matches_python_on_odd_text(spark):
    from adtrail.functions.text import fold, folded

    # Made-up strings: decomposed accents and case mappings that differ from a per-letter rule.
    cases = [unicodedata.normalize("NFD", "Giá BAO nhiêu"), "İstanbul", "ΟΔΟΣ ΣΑΣ.", "ẞ", "ＡＢＣ", "ǅ", "ﬁ", "", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    for row in df.select("t", folded("t").alias("f")).collect():
        assert row.f == (None if row.t is None else fold(row.t)), repr(row.t)
