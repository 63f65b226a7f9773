import math

import pytest

from tickloom.operators import quality

from .helpers import bar, bars_df

# One field of the base bar (100/110/90/108, volume 1000) changed per case:
# (field, value, kept by cleaning, kept by cleaning and validation).
CASES = [
    ("open", None, False, False),
    ("open", math.nan, False, False),
    ("price", None, False, False),
    ("price", 0.0, False, False),
    ("price", 108.00005, True, True),
    ("price", 108.001, True, False),
    ("volume", -1.0, False, False),
    ("volume", 0.0, True, False),
    ("volume", math.nan, True, True),
    ("high", 80.0, False, False),
    ("high", 107.99995, True, True),
    ("high", 107.9998, True, False),
    ("low", 100.0002, True, False),
]
FIELD_INDEX = {"open": 6, "high": 7, "low": 8, "price": 10, "volume": 11}


@pytest.fixture(scope="module")
def cases(spark):
    rows = []
    for i, (field, value, _, _) in enumerate(CASES):
        row = list(bar(i))
        row[FIELD_INDEX[field]] = value
        rows.append(tuple(row))
    return bars_df(spark, rows)


def test_clean_then_validate(cases):
    cleaned = {r.seq for r in quality.clean_bars(cases).collect()}
    both = {r.seq for r in quality.validate_bars(quality.clean_bars(cases)).collect()}
    for i, (field, value, keep_clean, keep_both) in enumerate(CASES):
        assert (i in cleaned) == keep_clean, (field, value)
        assert (i in both) == keep_both, (field, value)


def test_drop_report_charges_first_failing_rule(cases):
    report = {(r.market, r.outcome): r.bars for r in quality.quality_drop_report(cases).collect()}
    assert sum(report.values()) == len(CASES)
    assert report[("stock", "clean_missing")] == 2
    assert report[("stock", "clean_price")] == 2
    assert report[("stock", "validate_volume")] == 1
    assert report[("stock", "kept")] == 3


def test_features_and_their_law(spark):
    df = bars_df(spark, [bar(1), bar(2, o=108.0, c=100.0), bar(3, o=None), bar(4, c=math.nan)])
    rows = {r.seq: r for r in quality.candle_features(df).collect()}
    r = rows[1]
    assert (r.price_range, r.body_size, r.upper_shadow, r.lower_shadow, r.is_bullish) == (20.0, 8.0, 2.0, 10.0, True)
    assert rows[2].is_bullish is False
    assert math.isclose(rows[2].body_size + rows[2].upper_shadow + rows[2].lower_shadow, rows[2].price_range)
    assert rows[3].upper_shadow is None and rows[3].lower_shadow is None and rows[3].body_size is None
    assert math.isnan(rows[4].upper_shadow) and math.isnan(rows[4].lower_shadow)
    assert rows[4].is_bullish is False
