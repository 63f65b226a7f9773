"""Per-key ordered operators that stay balanced when one key dominates.

A per-symbol window partitioned by symbol alone sends every bar of a symbol to
one task; a symbol that holds a third of all bars would then run on one core
and spill.  These operators split each key into buckets of its leading order
column (an hour of bar time, or a range of arrival numbers), do the bulk of the
work inside (key, bucket) partitions, and repair only the rows that need data
from an earlier bucket in a second, small pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
POS = "_pos"
LEN = "_len"


def time_bucket(ts: Column | str, seconds: int = 86400) -> Column:
    """Bucket a timestamp into fixed spans (default one UTC day).  A symbol has at
    most one bar per interval and message copy, so a day holds at most 86,400
    one-second bars of a symbol however large the table grows; the edge set of
    ``trailing_window`` is bounded by the number of days, not by the bars."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))


def number_bucket(n: Column | str, width: int = 1_000_000) -> Column:
    """Bucket a monotone number, such as an arrival sequence, into ranges of ``width``."""
    c = F.col(n) if isinstance(n, str) else n
    return F.floor(c / F.lit(width))


def split_heavy_buckets(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    max_rows: int,
    samples_per_split: int = 64,
    seed: int = 17,
) -> DataFrame:
    """Add ``_bucket``, a pair of ``bucket`` and a range number, with any (key, bucket) of more than
    ``max_rows`` rows cut into contiguous ranges of ``order`` of about
    ``max_rows`` rows each.

    A symbol-day can still be huge (say, many copies of one bar).  Bucket sizes
    are counted map-side and the (small) list of heavy buckets is checkpointed;
    when it is empty, as it usually is, the buckets stay as they are.  Otherwise
    the heavy buckets are sampled, every ``samples_per_split``-th sampled
    position becomes a cut (also checkpointed), and each row's range is the
    number of cuts at or before it (tuples of the order columns compare
    lexicographically).  Light buckets join an empty cut list."""
    base = df.withColumn("_base", bucket)
    heavy = (
        base.groupBy(key, "_base").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > max_rows).select(key, "_base")
        .checkpoint()
    )
    if heavy.isEmpty():
        return base.withColumn(BUCKET, F.struct("_base", F.lit(0).alias("_part"))).drop("_base")
    point = F.struct(*[F.col(c) for c in order])
    rate = min(1.0, samples_per_split / max_rows)
    sample = base.sample(fraction=rate, seed=seed).join(heavy, [key, "_base"], "left_semi")
    nth = Window.partitionBy(key, "_base").orderBy("_p")
    cuts = (
        sample.select(key, "_base", point.alias("_p"))
        .withColumn("_i", F.row_number().over(nth))
        .filter(F.col("_i") % samples_per_split == 0)
        .groupBy(key, "_base")
        .agg(F.sort_array(F.collect_list("_p")).alias("_cuts"))
        .checkpoint()
    )
    part = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(
        F.size(F.filter(F.col("_cuts"), lambda cut: cut <= point)))
    return (
        base.join(cuts, [key, "_base"], "left")
        .withColumn(BUCKET, F.struct("_base", part.alias("_part")))
        .drop("_base", "_cuts")
    )


def _history(spec, size: int, sums: Sequence[str], lags: Sequence[str]) -> dict[str, Column]:
    # One sliding frame for every statistic: Spark evaluates aggregates that
    # share a frame together, once per row.
    frame = spec.rowsBetween(-size, -1)
    out = {"hist_n": F.count(F.lit(1)).over(frame)}
    out.update({f"sum_{c}": F.sum(c).over(frame) for c in sums})
    out.update({f"_hist_{c}": F.collect_list(c).over(frame) for c in lags})
    return out


def _spread_lags(frame: DataFrame, size: int, lags: Sequence[str]) -> DataFrame:
    n = F.col("hist_n").cast("int")
    lag_cols = {
        f"lag_{c}_{k}": F.when(n >= k, F.element_at(F.col(f"_hist_{c}"), -k))
        for c in lags for k in range(1, size + 1)
    }
    return frame.withColumns(lag_cols).drop(*[f"_hist_{c}" for c in lags])


def short_trailing_window(
    df: DataFrame, key: str, order: Sequence[str], size: int = 20, sums: Sequence[str] = (), lags: Sequence[str] = ()
) -> DataFrame:
    """``trailing_window`` for rows of which every key has a bounded few, such as
    its newest ones: one plain window per key, and the input is read once."""
    spec = Window.partitionBy(key).orderBy(*order)
    return _spread_lags(df.withColumns(_history(spec, size, sums, lags)), size, lags)


def trailing_window(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    size: int = 20,
    sums: Sequence[str] = (),
    lags: Sequence[str] = (),
    max_bucket_rows: int | None = 2_000_000,
    split_samples: int = 64,
) -> DataFrame:
    """Add statistics of the previous min(size, n) rows of the same key in
    ``order`` (a total order): ``hist_n`` (how many), ``sum_<c>`` for each column
    in ``sums``, and ``lag_<c>_<k>`` (the value k rows back, NULL beyond the
    history) for k = 1..size and each column in ``lags``.  A NULL in a lag
    column is kept as a value, so ``lags`` columns should not hold NULLs.

    ``bucket`` must never decrease along ``order`` within a key.  Buckets of
    more than ``max_bucket_rows`` rows are cut further (``split_heavy_buckets``).

    * Bulk: one shuffle on (key, bucket) and a window inside each bucket.  A row
      at position ``size`` or later in its bucket has its whole history there.
    * Edges: the first and last ``size`` rows of every bucket, from the same
      shuffle.  That set holds every true predecessor of each bucket's first
      ``size`` rows; a window over it per key repairs those rows.  It has at most
      2·size rows per bucket however many bars a key has.

    Lags are read from one collected frame with ``element_at``, which stays
    inside generated code.
    """
    cols = list(df.columns)
    ordering = [F.col(c) for c in order]

    def stats(spec) -> dict[str, Column]:
        return _history(spec, size, sums, lags)

    if max_bucket_rows is None:
        bucketed = df.withColumn(BUCKET, bucket)
    else:
        bucketed = split_heavy_buckets(df, key, order, bucket, max_bucket_rows, split_samples)
    in_bucket = Window.partitionBy(key, BUCKET).orderBy(*ordering)
    placed = bucketed.withColumns({
        POS: F.row_number().over(in_bucket),
        LEN: F.count(F.lit(1)).over(Window.partitionBy(key, BUCKET)),
    })
    bulk = placed.withColumns(stats(in_bucket)).filter(F.col(POS) > size)
    # One condition for both edges: a plain row_number() limit would be planned
    # before the shuffle, and the two branches could not share it.
    edges = placed.filter((F.col(POS) <= size) | (F.col(POS) > F.col(LEN) - size))
    repaired = edges.withColumns(stats(Window.partitionBy(key).orderBy(*ordering))).filter(F.col(POS) <= size)
    keep = cols + list(stats(in_bucket).keys())
    return _spread_lags(bulk.select(*keep).unionByName(repaired.select(*keep)), size, lags)


def running_max_before(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same key that come
    strictly earlier in ``order`` (NULL for the first row).

    Per (key, bucket) maxima are a small pre-aggregated table; a window over it
    gives each bucket the maximum of all earlier buckets, and a window inside
    each (key, bucket) partition adds the in-bucket running maximum.  The join
    and the in-bucket window share one hash partitioning on (key, bucket).
    """
    with_bucket = df.withColumn(BUCKET, bucket)
    per_bucket = with_bucket.groupBy(key, BUCKET).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, BUCKET, F.max("_bucket_max").over(earlier).alias("_carry"))
    inside = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = with_bucket.join(carried, [key, BUCKET], "left")
    return joined.withColumn(
        out,
        F.when(F.col("_carry").isNull(), F.max(value).over(inside)).otherwise(
            F.greatest(F.col("_carry"), F.max(value).over(inside))
        ),
    ).drop(BUCKET, "_carry")
