"""Series jobs against plain Python over whole tables, and their operators with buckets of any size."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import bar, bars_df
from tickloom.operators import gaps, quality, series, signals
from tickloom.plans import bars as bar_plans
from tickloom.plans import series as plans
from tickloom.session import run_dir


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def by_series(spark, medium_dir):
    """The bars that count, by symbol and interval, in time order."""
    found = defaultdict(dict)
    for r in sorted(signals.scored_bars(quality.enrich_bars(spark.read.parquet(f"{medium_dir}/market_bars.parquet"))).collect(), key=lambda r: r.seq):
        found[r.symbol, r.interval][r.time] = r
    return {k: [v[t] for t in sorted(v)] for k, v in found.items()}


def close_to(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def plain_indicators(rows, span, period):
    out, ema, gain, loss = {}, None, 0.0, 0.0
    for k, r in enumerate(rows):
        ema = r.close if k == 0 else ema + 2 / (span + 1) * (r.close - ema)
        change = r.close - rows[k - 1].close if k else 0.0
        up, down = max(change, 0.0), max(-change, 0.0)
        if k <= period:
            gain, loss = gain + up / period, loss + down / period
        else:
            gain, loss = ((period - 1) * gain + up) / period, ((period - 1) * loss + down) / period
        out[r.seq] = (ema, 100 * gain / (gain + loss) if k >= period and gain + loss > 0 else None)
    return out


@pytest.mark.parametrize("span, period, seconds, most", [(20, 14, 86_400, 1_000_000), (3, 2, 7 * 86_400, 7), (1, 1, 3600, 1_000_000)])
def test_indicators_equal_the_plain_recursion(spark, medium_dir, by_series, span, period, seconds, most):
    found = series.indicators(plans._bars(spark, medium_dir), span, period, seconds, most).collect()
    want = {k: v for rows in by_series.values() for k, v in plain_indicators(rows, span, period).items()}
    assert {r.seq for r in found} == set(want)
    assert all(close_to(r.ema, want[r.seq][0]) and close_to(r.rsi, want[r.seq][1]) for r in found)


def test_unchanged_closes_have_no_strength(spark):
    rows = [bar(k, minute=k, c=108.0 + (k == 20)) for k in range(25)]
    found = series.indicators(series.one_per_bar(signals.scored_bars(quality.enrich_bars(bars_df(spark, rows))))).collect()
    rsi = {r.seq: r.rsi for r in found}
    assert [k for k in range(25) if rsi[k] is not None] == [20, 21, 22, 23, 24] and rsi[20] == 100


@pytest.mark.parametrize("seconds", [60, 86_400])
def test_a_split_day_has_the_same_drift(spark, medium_dir, seconds):
    some = plans._bars(spark, medium_dir)
    one, other = ({r.seq: r.running_vwap for r in series.vwap_drift(some, s).collect()} for s in (3600, seconds))
    assert one.keys() == other.keys() and all(close_to(one[k], other[k]) for k in one)


def test_returns_after_signals_equal_a_plain_count(spark, medium_dir, by_series):
    after = {r.seq: (r.close, n.close) for rows in by_series.values() for r, n in zip(rows, rows[1:])}
    moves = defaultdict(list)
    for s in bar_plans.all_signals(spark, medium_dir).collect():
        own, following = after.get(s.seq, (0, 0))
        if own > 0 and not (s.signal_type == "prediction" and abs(s.predicted_price - own) <= 1e-9 * own):
            moves[s.signal_type, s.direction].append(following / own - 1)
    found = plans.signal_backtest(spark, medium_dir).collect()
    assert len(found) == len(moves)
    for r in found:
        own = moves[r.signal_type, r.direction]
        assert (r.signals, r.rises, r.falls) == (len(own), sum(m > 0 for m in own), sum(m < 0 for m in own))
        assert math.isclose(r.mean_return, sum(own) / len(own), abs_tol=1e-12) and math.isclose(r.mean_abs_return, sum(map(abs, own)) / len(own), abs_tol=1e-12)


def test_candles_of_other_widths(spark):
    rows = [bar(k, minute=10 * k, c=100.0 + k, v=100.0) for k in range(7)]  # 14:00 to 15:00, half-hour candles
    some = series.one_per_bar(signals.scored_bars(quality.enrich_bars(bars_df(spark, rows))))
    found = [(r.start, r.close, r.bars, r.vwap) for r in series.rollup_candles(some, 1800).orderBy("start").collect()]
    at = dt.datetime(2026, 7, 2, 14, 0)
    assert found == [(at, 102.0, 3, 100.0), (at + dt.timedelta(minutes=30), 105.0, 3, 100.0), (at + dt.timedelta(hours=1), 106.0, 1, 100.0)]
    with pytest.raises(ValueError):
        series.rollup_candles(some, 7 * 3600)


def plain_gaps(rows):
    """Slot by slot through the calendar."""
    filled = defaultdict(set)
    for r in rows:
        step = {"1s": 1, "1Min": 60, "1m": 60}.get(r.interval)
        if r.symbol is None or r.closed is False or r.topic not in ("raw.stocks", "raw.crypto") or not step or r.time is None:
            continue
        second = math.floor(r.time.replace(tzinfo=dt.timezone.utc).timestamp())
        if session(r.topic, second - second % step, step):
            filled[r.topic, r.symbol, step].add(second - second % step)
    out = {}
    for key, slots in filled.items():
        days = defaultdict(lambda: [0, 0, 0, 0])
        for at in range(min(slots), max(slots) + 1, key[2]):
            if session(key[0], at, key[2]):
                day = days[at // 86_400]
                day[0] += 1
                day[1] += at in slots
                day[3] = 0 if at in slots else day[3] + 1
                day[2] = max(day[2], day[3])
        out |= {(*key, d): (n, p, n - p, g) for d, (n, p, g, _) in days.items()}
    return out


def session(topic, at, step):
    return topic == "raw.crypto" or ((at // 86_400 + 3) % 7 < 5 and 48_600 <= at % 86_400 and at % 86_400 + step <= 72_000)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_gaps_equal_a_walk_through_the_calendar(spark, data_root, name):
    table = spark.read.parquet(f"{data_root}/{name}/market_bars.parquet")
    minutes = table.filter("interval <> '1s' OR timestamp < '2026-03-05'")  # keeps the walk short
    from tickloom.functions.time import parse_bar_time

    want = plain_gaps(minutes.withColumn("time", parse_bar_time("timestamp")).collect())
    epoch = dt.date(1970, 1, 1)
    found = {(r.topic, r.symbol, r.step_seconds, (r.day - epoch).days): (r.expected, r.present, r.missing, r.longest_gap) for r in gaps.gap_report(minutes).collect()}
    assert found == want and len(want) > 100


def test_forecasts_learn_from_the_past_alone(spark, medium_dir, by_series):
    first = plans.train_close_model(spark, medium_dir).collect()
    border = dt.datetime(2026, 8, 1)
    before = {r.seq: rows[k - 1].close for rows in by_series.values() for k, r in enumerate(rows) if k >= 20 and r.time >= border and r.close > 0}
    assert {r.seq for r in first} == before.keys()
    error = lambda guess: sum(abs(guess(r) - r.close) / r.close for r in first) / len(first)
    assert error(lambda r: r.predicted_close) <= 1.05 * error(lambda r: before[r.seq])
    # Doubling the last bar of every series changes no forecast.
    last = {rows[-1].seq for rows in by_series.values()}
    folder = run_dir(spark, "changed")
    table = spark.read.parquet(f"{medium_dir}/market_bars.parquet")
    table.withColumns({c: F.when(F.col("seq").isin(*last), 2 * F.col(c)).otherwise(F.col(c)) for c in ("open", "high", "low", "close", "price")}).write.parquet(f"{folder}/market_bars.parquet")
    again = {r.seq: r.predicted_close for r in plans.train_close_model(spark, folder).collect()}
    assert all(close_to(again[r.seq], r.predicted_close) for r in first)
    assert plans.train_close_model(spark, medium_dir, test_from="2020-01-01T00:00:00Z").count() > len(first)


def test_series_jobs_take_an_empty_table(spark):
    folder = run_dir(spark, "none")
    bars_df(spark, []).write.parquet(f"{folder}/market_bars.parquet")
    for job in (plans.rollup_candles, plans.intraday_vwap_drift, plans.technical_indicators, plans.signal_backtest, plans.gap_report, plans.train_close_model):
        assert job(spark, folder).count() == 0
