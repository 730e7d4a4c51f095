"""Phone detection in chat text and the phone join key, by worked examples."""

import pytest

from adtrail.functions.phones import phone_in_text, phone_key

# Made-up texts for the test: the stated examples plus odd spacing and digits.
DETECT_CASES = {
    "ma 10901000001": "0901000001",
    "0901000001 0901000002": None,
    "0901000001 2 buoi": None,
    "+84 901 000 001": "0901000001",
    "84-901-000-001": "0901000001",
    "090.100.0001": "0901000001",
    "goi em 0901 000 001 nhe": "0901000001",
    "so cu 0123456789, so moi 0912345678": "0912345678",
    "0９０１０００００１": None,
    "SĐT: 0351234567.": "0351234567",
    "0901\n000\t001": "0901000001",
    "09010000012": None,
    "0212345678": None,
    "+84(901)000001": None,
    "": None,
    None: None,
}

KEY_CASES = {
    "+84 901-000-001": "0901000001",
    "901000001": "0901000001",
    "0901000001": "0901000001",
    "841234567": "01234567",
    "0084901000001": "0084901000001",
    "abc": None,
    "": None,
    None: None,
    "٠٩٠١": "0٠٩٠١",
}


@pytest.fixture(scope="module")
def texts(spark):
    values = sorted(set(DETECT_CASES) | set(KEY_CASES), key=repr)
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_detect_examples(texts):
    got = {r.t: r.phone for r in texts.select("t", phone_in_text("t").alias("phone")).collect()}
    for text, want in DETECT_CASES.items():
        assert got[text] == want, text


def test_key_examples(texts):
    got = {r.t: r.phone for r in texts.select("t", phone_key("t").alias("phone")).collect()}
    for raw, want in KEY_CASES.items():
        assert got[raw] == want, raw
