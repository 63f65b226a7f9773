"""Plain-Python readings of the feed, decoding, contract and conformance rules,
one record at a time, used as brute-force references for the Spark jobs."""

import datetime as dt
import json
import re

import numpy as np

RAW_FIELDS = ["symbol", "market", "timestamp", "open", "high", "low", "close", "price", "volume",
              "trades", "vwap", "closed", "interval"]
CONTRACT_KEYS = ["symbol", "market", "timestamp", "open", "high", "low", "close", "price", "volume", "interval"]
PRICES = ["open", "high", "low", "close", "price", "volume"]


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def number_or_text(x):
    """A JSON number, or text holding a number, as a float; else None."""
    if _is_number(x):
        return float(x)
    if isinstance(x, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", x, re.ASCII):
        return float(x)
    return None


def _no_constant(token):
    raise ValueError(f"{token} is not JSON")


def _loads(text):
    if text is None:
        return None
    try:
        return json.loads(text, parse_constant=_no_constant)
    except ValueError:
        return None


def stock_rows(frame_id, payload):
    arr = _loads(payload)
    if not isinstance(arr, list):
        return []
    out = []
    for pos, item in enumerate(arr):
        if not isinstance(item, dict) or item.get("T") != "b":
            continue
        if "S" not in item or "t" not in item:
            continue
        p = {k: number_or_text(item[k]) if k in item else None for k in "ohlcv"}
        if any(v is None for v in p.values()):
            continue
        trades, vwap = 0, 0.0
        if "n" in item:
            n = number_or_text(item["n"])
            if n is None:
                continue
            trades = int(n)
        if "vw" in item:
            vwap = number_or_text(item["vw"])
            if vwap is None:
                continue
        sym, ts = item["S"], item["t"]
        sym = None if sym is None else (sym if isinstance(sym, str) else json.dumps(sym))
        ts = None if ts is None else (ts if isinstance(ts, str) else json.dumps(ts))
        out.append((frame_id, pos, sym, "stock", ts, p["o"], p["h"], p["l"], p["c"], p["c"], p["v"],
                    trades, vwap, True, "1Min"))
    return out


def _iso(ms):
    moment = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    text = moment.strftime("%Y-%m-%dT%H:%M:%S")
    if ms % 1000:
        text += ".%06d" % ((ms % 1000) * 1000)
    return text + "+00:00"


def crypto_row(frame_id, payload):
    """(row, None) for a usable kline frame, else (None, reject reason)."""
    v = _loads(payload)
    if v is None:
        return None, "bad_json"
    if not isinstance(v, dict) or not isinstance(v.get("data"), dict) or v["data"].get("e") != "kline":
        return None, "not_kline"
    k = v["data"].get("k")
    if not isinstance(k, dict) or any(key not in k for key in "stiohlcvnx"):
        return None, "bad_item"
    if not _is_number(k["t"]):
        return None, "bad_item"
    p = {key: number_or_text(k[key]) for key in "ohlcv"}
    if any(x is None for x in p.values()):
        return None, "bad_item"
    n = k["n"]
    if isinstance(n, str):
        try:
            n = int(n)
        except ValueError:
            return None, "bad_item"
    if not _is_number(n) or n != int(n):
        return None, "bad_item"
    if not isinstance(k["x"], bool):
        return None, "bad_item"
    symbol = None if k["s"] is None else str(k["s"])
    row = (frame_id, symbol, "crypto", _iso(int(k["t"])), p["o"], p["h"], p["l"], p["c"], p["c"], p["v"],
           int(n), None, k["x"], k["i"])
    return row, None


def contract(value):
    """The first bar-contract rule a record breaks, or None."""
    v = _loads(value)
    if not isinstance(v, dict):
        return "not_object"
    for key in CONTRACT_KEYS:
        if key not in v:
            return f"missing:{key}"
    for key in PRICES:
        if not _is_number(v[key]):
            return f"type:{key}"
    for key in ["symbol", "timestamp"]:
        if not isinstance(v[key], str) or not v[key]:
            return f"type:{key}"
    if v["high"] < v["low"]:
        return "high_below_low"
    if v["high"] < v["open"] or v["high"] < v["close"]:
        return "high_below_open_close"
    if v["low"] > v["open"] or v["low"] > v["close"]:
        return "low_above_open_close"
    if v["volume"] < 0:
        return "negative_volume"
    if v["price"] <= 0:
        return "price_not_positive"
    return None


def conform(value):
    """The typed record of a conforming value, else None."""
    v = _loads(value)
    if not isinstance(v, dict):
        return None
    out = {}
    for key in ["symbol", "market", "timestamp"]:
        if not isinstance(v.get(key), str):
            return None
        out[key] = v[key]
    for key in PRICES:
        x = number_or_text(v.get(key))
        if x is None:
            return None
        out[key] = x
    t = v.get("trades")
    if t is None:
        out["trades"] = None
    elif isinstance(t, str):
        try:
            out["trades"] = int(t.strip())
        except ValueError:
            return None
    elif _is_number(t) and t == int(t):
        out["trades"] = int(t)
    else:
        return None
    for key in ["vwap", "price_range", "body_size", "upper_shadow", "lower_shadow"]:
        x = v.get(key)
        out[key] = None if x is None else number_or_text(x)
        if x is not None and out[key] is None:
            return None
    b = v.get("is_bullish")
    if b is not None and not isinstance(b, bool):
        return None
    out["is_bullish"] = b
    if not out["high"] >= out["low"]:
        return None
    return out


def parse(value):
    """The thirteen raw fields decoded from a record, or None when dropped."""
    v = _loads(value)
    if not isinstance(v, dict):
        return None
    out = []
    for key in RAW_FIELDS:
        x = v.get(key)
        if key in ("symbol", "market", "timestamp", "interval"):
            if x is None or isinstance(x, (dict, list)):
                y = None
            elif isinstance(x, str):
                y = x
            elif isinstance(x, bool):
                y = "true" if x else "false"
            elif isinstance(x, float) and x != x:
                y = "NaN"
            else:
                y = json.dumps(x)
        elif key == "trades":
            y = x if isinstance(x, int) and not isinstance(x, bool) else None
        elif key == "closed":
            y = x if isinstance(x, bool) else None
        else:
            y = float(x) if _is_number(x) else None
        out.append(y)
    return out if out[0] is not None else None


def signals_by_history(bars, key_cols, order_cols, size=20, warm_up=10):
    """Signals per bar from a pandas frame of scored bars with features, history
    in ``order_cols`` per symbol: {(key..., signal_type): (direction, confidence)}."""
    out = {}
    for _, g in bars.sort_values(order_cols, kind="mergesort").groupby("symbol", sort=False):
        vol, rng, close = g.volume.to_numpy(), g.price_range.to_numpy(), g.close.to_numpy()
        keys = list(g[key_cols].itertuples(index=False, name=None))
        for i, key in enumerate(keys):
            body, width, bull = g.body_size.iloc[i], g.price_range.iloc[i], g.is_bullish.iloc[i]
            ratio = 0.0 if width == 0 else body / width
            side = "BULLISH" if bull else "BEARISH"
            trend = "NEUTRAL" if width == 0 else (
                f"STRONG_{side}" if ratio > 0.7 else f"WEAK_{side}" if ratio > 0.4 else "NEUTRAL")
            out[key + ("trend",)] = (trend, ratio)
            w = min(size, i)
            if i < warm_up:
                continue
            av, ar = vol[i - w:i].mean(), rng[i - w:i].mean()
            vr = vol[i] / av if av > 0 else 0.0
            pr = rng[i] / ar if ar > 0 else 0.0
            out[key + ("anomaly",)] = ("ANOMALY" if vr > 3.0 or pr > 2.5 else "NORMAL", max(vr, pr))
            y = close[i - w:i]
            slope, icept = np.polyfit(np.arange(w), y, 1)
            predicted = icept + slope * w
            out[key + ("prediction",)] = ("UP" if predicted > close[i] else "DOWN", predicted - close[i])
    return out
