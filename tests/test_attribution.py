from decimal import Decimal

from adtrail.plans import attribution, inbox
from tests.golden import PERIOD, golden_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_matches_hand_worked_case(spark):
    report = attribution.attribution_report(golden_tables(spark), PERIOD)
    assert report.columns == attribution.REPORT_COLUMNS
    assert rows(report) == [
        ("B", Decimal(800000), 1, 1, 0, 2, Decimal(1300000), Decimal("1.63")),
        ("A", Decimal(400000), 3, 2, 2, 2, Decimal(1100000), Decimal("2.75")),
        ("C", Decimal(100000), 0, 0, 0, 0, Decimal(0), Decimal("0.00")),
    ]


def test_count_once_credits_shared_phone_once(spark):
    report = attribution.attribution_report(golden_tables(spark), PERIOD, count_once=True)
    by_ad = {r.ad_id: r for r in report.collect()}
    assert by_ad["A"].revenue == Decimal(600000)
    assert by_ad["A"].roas == Decimal("1.50")
    assert by_ad["B"].revenue == Decimal(1300000)


def test_summary_rounds_half_even(spark):
    report = attribution.attribution_report(golden_tables(spark), PERIOD)
    assert rows(attribution.attribution_summary(report)) == [
        (Decimal(1300000), Decimal(2400000), Decimal("1.85"), 3)
    ]


def test_summary_of_empty_report(spark):
    report = attribution.attribution_report(golden_tables(spark), PERIOD).limit(0)
    assert rows(attribution.attribution_summary(report)) == [(Decimal(0), Decimal(0), None, 0)]


def test_inbox_metrics(spark):
    t = golden_tables(spark)
    assert rows(inbox.inbox_metrics(t.chat_messages, t.ad_referrals, PERIOD)) == [(5, 4, 1, 3)]
