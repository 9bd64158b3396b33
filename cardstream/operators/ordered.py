"""Ordered per-key computations that never put one key's rows in one task.

A window partitioned by a key alone sorts all of that key's rows in one
task; a key holding a large share of the data (a hot user, a topic
partition) then makes one enormous task.  Here rows are cut into blocks:
(key, block) where the block is a monotone function of the ordering (an
hour of event time, a range of offsets).  Each block is processed by its own
window, and what crosses block borders (totals so far, the last row, a short
look-back) comes from a small table of one row per (key, block), ordered per
key and joined back on (key, block).  The big side is already partitioned by
(key, block) for the local window, so the join adds no shuffle of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
BLOCK = "_blk"


def time_block(ts: Column | str, block_us: int = HOUR_US) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(block_us)).cast("long")


def _local(key, order):
    return Window.partitionBy(*key, BLOCK).orderBy(*order)


def _across(key):
    return Window.partitionBy(*key).orderBy(BLOCK)


_AGG = {"sum": F.sum, "max": F.max, "count": F.count}
_MERGE = {"sum": F.sum, "max": F.max, "count": F.sum}


def running_many(df: DataFrame, key: list[str], order: list[str],
                 specs: list[tuple[Column, str, str]], inclusive: bool = True,
                 strictly_before: str | None = None) -> DataFrame:
    """Several running aggregates in one pass: for each ``(value, out, how)``
    (``how`` one of sum, count, max), ``out`` = that aggregate of ``value``
    over the key's rows up to this one in ``order`` (this row included unless
    ``inclusive`` is false).  With ``strictly_before`` (a numeric column the
    blocks are cut on, such as event time in microseconds) only rows with a
    strictly smaller value count, so rows at the same instant never see each
    other.  ``df`` must carry the block column."""
    if strictly_before is not None:
        frame = (Window.partitionBy(*key, BLOCK).orderBy(strictly_before)
                 .rangeBetween(Window.unboundedPreceding, -1))
    else:
        frame = _local(key, order).rowsBetween(Window.unboundedPreceding,
                                               Window.currentRow if inclusive else -1)
    local = df
    for i, (value, _, how) in enumerate(specs):
        local = local.withColumn(f"_v{i}", value)
    local = local.withColumns({f"_l{i}": _AGG[how](f"_v{i}").over(frame)
                               for i, (_, _, how) in enumerate(specs)})
    totals = local.groupBy(*key, BLOCK).agg(*[_AGG[how](f"_v{i}").alias(f"_t{i}")
                                              for i, (_, _, how) in enumerate(specs)])
    before_frame = _across(key).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*key, BLOCK, *[_MERGE[how](f"_t{i}").over(before_frame).alias(f"_b{i}")
                                          for i, (_, _, how) in enumerate(specs)])
    j = local.join(before, [*key, BLOCK], "left")
    outs = {}
    for i, (_, out, how) in enumerate(specs):
        lo, bf = F.col(f"_l{i}"), F.col(f"_b{i}")
        if how == "max":
            outs[out] = F.greatest(lo, bf)
        elif how == "count":
            outs[out] = F.coalesce(lo, F.lit(0)) + F.coalesce(bf, F.lit(0))
        else:
            outs[out] = F.when(lo.isNull() & bf.isNull(), F.lit(None)).otherwise(
                F.coalesce(lo, F.lit(0)) + F.coalesce(bf, F.lit(0)))
    drop = [f"_{p}{i}" for i in range(len(specs)) for p in ("v", "l", "b")]
    return j.withColumns(outs).drop(*drop)


def running(df: DataFrame, key: list[str], order: list[str], value: Column, out: str,
            how: str = "sum", inclusive: bool = True) -> DataFrame:
    """One running aggregate; see :func:`running_many`."""
    return running_many(df, key, order, [(value, out, how)], inclusive)


def previous(df: DataFrame, key: list[str], order: list[str], cols: list[str],
             out: str = "_prev") -> DataFrame:
    """``out`` = struct of ``cols`` of the key's previous row in ``order``
    (null for its first row).  ``df`` must carry the block column."""
    packed = F.struct(*[F.col(c) for c in cols])
    local = df.withColumn(out, F.lag(packed).over(_local(key, order)))
    last = local.groupBy(*key, BLOCK).agg(
        F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_last"))
    carried = last.select(*key, BLOCK, F.lag("_last").over(_across(key)).alias("_carry"))
    j = local.join(carried, [*key, BLOCK], "left")
    return j.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry")


def lookback_count(df: DataFrame, key: list[str], ts: str, lookback_us: int, out: str,
                   block_us: int = HOUR_US) -> DataFrame:
    """``out`` = number of the key's rows whose time lies in
    ``[t - lookback, t]`` (rows at equal time included).  Each block also
    sees, as context, the previous block's rows within the look-back of its
    start; ``lookback_us`` must not exceed ``block_us``."""
    if lookback_us > block_us:
        raise ValueError("look-back longer than a block")
    t = F.unix_micros(F.col(ts))
    base = df.withColumn("_t", t).withColumn(BLOCK, time_block(ts, block_us)).withColumn(
        "_ctx", F.lit(False))
    ctx = (base.where(F.col("_t") >= (F.col(BLOCK) + 1) * F.lit(block_us) - F.lit(lookback_us))
           .withColumn(BLOCK, F.col(BLOCK) + 1).withColumn("_ctx", F.lit(True)))
    both = base.unionByName(ctx)
    w = Window.partitionBy(*key, BLOCK).orderBy("_t").rangeBetween(-lookback_us, 0)
    counted = both.withColumn(out, F.count(F.lit(1)).over(w))
    return counted.where(~F.col("_ctx")).drop("_t", "_ctx", BLOCK)
