import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickloom.operators import envelopes, quality

T0 = dt.datetime(2026, 7, 2, 14, 0, 1)
GOOD = {"symbol": "AAA", "market": "stock", "timestamp": "2026-07-02T14:00:00Z", "open": 100, "high": 110,
        "low": 90, "close": 108, "price": 108, "volume": 1000, "trades": 5, "vwap": 100.5, "closed": True,
        "interval": "1Min"}


def _with(**kw):
    d = dict(GOOD)
    for k, v in kw.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Broker record values below are made up for the tests.
VALUES = [
    (0, json.dumps(GOOD), None),
    (1, "not json", "not_object"),
    (2, "[]", "not_object"),
    (3, _with(market=KeyError), "missing:market"),
    (4, _with(open="5.96"), "type:open"),
    (5, _with(close=None), "type:close"),
    (6, _with(symbol=""), "type:symbol"),
    (7, _with(high=80), "high_below_low"),
    (8, _with(high=105), "high_below_open_close"),
    (9, _with(low=101), "low_above_open_close"),
    (10, _with(volume=-1), "negative_volume"),
    (11, _with(price=0), "price_not_positive"),
    (12, _with(volume=0, price=1), None),
    (13, '{"symbol":NaN}', "not_object"),
    (14, _with(trades=5.5), None),
]


@pytest.fixture(scope="module")
def env(spark):
    rows = [(b"AAA", v.encode(), "raw.stocks", 0, off, T0, 0) for off, v, _ in VALUES]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")


def test_contract_reasons(env):
    got = {r.offset: (r.is_valid, r.reject_reason) for r in envelopes.check_contract(env).collect()}
    for off, _, reason in VALUES:
        assert got[off] == (reason is None, reason), off


def test_parse_bars_keeps_other_fields(env):
    rows = {r.offset: r for r in envelopes.parse_bars(env).collect()}
    assert 1 not in rows and 2 not in rows
    assert rows[4].open is None and rows[4].close == 108.0
    assert rows[14].trades is None and rows[14].vwap == 100.5
    assert rows[13].symbol == "NaN"
    assert rows[0].kafka_timestamp == T0


def test_conform_bars(env):
    got = {r.offset: r for r in envelopes.conform_bars(env).collect()}
    assert got[4].open == 5.96
    assert 14 not in got and 7 not in got and 5 not in got
    assert got[0].trades == 5 and got[0].is_bullish is None


def test_route_and_audit(spark, env):
    parsed = envelopes.parse_bars(env).withColumn(
        "market", F.when(F.col("offset") == 12, F.lit("fx")).otherwise(F.col("market")))
    routed = envelopes.route_bars(quality.enrich_bars(parsed))
    rows = {r.source_offset: r for r in routed.collect()}
    assert rows[0].topic == "clean.stocks" and rows[0].key == "AAA"
    value = json.loads(rows[0].value)
    assert value["kafka_timestamp"].startswith("2026-07-02T14:00:01") and "price_range" in value
    audit = {(r.level, r.topic, r.market): r.records for r in envelopes.routing_audit(routed).collect()}
    assert audit[("total", None, None)] == len(rows)
    assert sum(v for (lvl, _, _), v in audit.items() if lvl == "topic") == len(rows)


def test_raw_record_writes_bare_nan(spark):
    df = spark.createDataFrame([("AAA", float("nan")), (None, 1.0)], "symbol string, volume double")
    for c in ["market", "timestamp", "interval"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ["open", "high", "low", "close", "price", "vwap"]:
        df = df.withColumn(c, F.lit(1.5))
    df = df.withColumn("trades", F.lit(3)).withColumn("closed", F.lit(True))
    out = envelopes.raw_record(df, F.lit("raw.stocks")).collect()
    text = bytes(out[0]["_value"]).decode()
    assert '"volume":NaN' in text and '"market":null' in text
    assert bytes(out[1]["_key"]).decode() == "UNKNOWN"


def _records(spark, values):
    rows = [("k", v.encode(), "raw.stocks", 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_numbers_sent_as_text_are_missing_and_the_rest_stays(spark):
    texts = ["5.96", "NaN", "Infinity", "-INF", "", "x"]
    found = envelopes.parse_bars(_records(spark, [_with(open=t, vwap=t) for t in texts])).collect()
    assert [(r.symbol, r.open, r.vwap, r.close) for r in found] == [("AAA", None, None, 108.0)] * len(texts)


def test_each_record_is_decoded_once(spark, capsys):
    """A filter on a decoded field must not decode the record again."""
    quality.enrich_bars(envelopes.parse_bars(_records(spark, [_with()]))).explain("simple")
    assert capsys.readouterr().out.count("from_json") == 1
