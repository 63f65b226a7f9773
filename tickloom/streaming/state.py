"""Per-symbol signal history carried between micro-batches.

Streams reject row-frame windows, so the trailing history lives in keyed state:
each symbol keeps its bar count and its last ``size`` volumes, ranges and
closes.  Each micro-batch attaches to every bar the history it was scored
against, in the order the bars arrived, and the same column expressions as
the batch jobs turn that history into signals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

STATE_SCHEMA = T.StructType([
    T.StructField("bars_seen", T.LongType()),
    T.StructField("volumes", T.ArrayType(T.DoubleType())),
    T.StructField("ranges", T.ArrayType(T.DoubleType())),
    T.StructField("closes", T.ArrayType(T.DoubleType())),
])



def _history_updater(order: Sequence[str], size: int):
    order = list(order)

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            seen, vols, rngs, closes = state.get
        else:
            seen, vols, rngs, closes = 0, [], [], []
        bars = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        held = len(closes)
        pad = np.full(size, np.nan)

        def windows(history, current):
            # Row i of the result holds the ``size`` values before bar i, oldest
            # first, NaN where the symbol had fewer bars.
            series = np.concatenate([pad, np.asarray(history, dtype="float64"), current])
            return sliding_window_view(series, size)[held: held + len(current)]

        v = windows(vols, bars["volume"].to_numpy(dtype="float64"))
        r = windows(rngs, bars["price_range"].to_numpy(dtype="float64"))
        c = windows(closes, bars["close"].to_numpy(dtype="float64"))
        count = np.minimum(held + np.arange(len(bars)), size)
        bars["hist_n"] = count.astype("int64")
        bars["sum_volume"] = np.where(count > 0, np.nansum(v, axis=1), np.nan)
        bars["sum_price_range"] = np.where(count > 0, np.nansum(r, axis=1), np.nan)
        for k in range(1, size + 1):
            bars[f"lag_close_{k}"] = c[:, size - k]
        tail = slice(-size, None)
        all_v = np.concatenate([np.asarray(vols, dtype="float64"), bars["volume"].to_numpy(dtype="float64")])
        all_r = np.concatenate([np.asarray(rngs, dtype="float64"), bars["price_range"].to_numpy(dtype="float64")])
        all_c = np.concatenate([np.asarray(closes, dtype="float64"), bars["close"].to_numpy(dtype="float64")])
        state.update((seen + len(bars), all_v[tail].tolist(), all_r[tail].tolist(), all_c[tail].tolist()))
        yield bars

    return update


def attach_stream_history(scored: DataFrame, order: Sequence[str], size: int = 20) -> DataFrame:
    """Add the history statistics of the batch operator (``hist_n``, volume and
    range sums, ``lag_close_k``) to a streaming DataFrame of scored bars, with
    per-symbol state checkpointed by the query.  ``order`` breaks ties inside a
    micro-batch; across micro-batches the arrival order of the stream rules."""
    out_schema = T.StructType(
        list(scored.schema.fields)
        + [T.StructField("hist_n", T.LongType()),
           T.StructField("sum_volume", T.DoubleType()),
           T.StructField("sum_price_range", T.DoubleType())]
        + [T.StructField(f"lag_close_{k}", T.DoubleType()) for k in range(1, size + 1)]
    )
    return scored.groupBy("symbol").applyInPandasWithState(
        _history_updater(order, size),
        outputStructType=out_schema,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
