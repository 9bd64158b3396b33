"""Approximate aggregates with bounded state, and seeded samples."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A distinct count's sketch has at most 2 ** SKETCH_SIZE bytes, and an error of about 1%.
SKETCH_SIZE = 14

# Counters kept per partition by the heavy-hitter summary.  The undercount
# of any key is at most N / (COUNTERS + 1) over the whole input.
COUNTERS = 1000


def _misra_gries(chunks: Iterator[pd.DataFrame], column: str, k: int) -> Iterator[pd.DataFrame]:
    counters: dict = {}
    total = 0
    for chunk in chunks:
        values = chunk[column]
        total += len(values)
        for key, n in values.value_counts(dropna=True).items():
            counters[key] = counters.get(key, 0) + int(n)
        if len(counters) > k:
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {key: n - cut for key, n in counters.items() if n > cut}
    keys = list(counters)
    yield pd.DataFrame({"key": keys, "count": [counters[x] for x in keys],
                        "rows": [total] * len(keys)})
    yield pd.DataFrame({"key": [None], "count": [0], "rows": [total]})


def heavy_hitters(df: DataFrame, column: str, min_share: float, k: int = COUNTERS,
                  materialize=None) -> DataFrame:
    """Keys with at least ``min_share`` of the non-null rows, and estimated counts.

    Each partition keeps a Misra-Gries summary of at most ``k`` counters,
    fed in chunks; summing the partition summaries undercounts any key by
    at most N / (k + 1).  A key is reported when its estimate reaches
    ``min_share * N - N / (k + 1)``, so every key at ``min_share`` is
    present and keys further below it are not.  The summaries (at most ``k``
    rows per partition) feed both the estimates and the row total; pass
    ``materialize`` (DataFrame -> DataFrame) to compute them only once.
    """
    col = df.select(F.col(column).alias("key")).where(F.col("key").isNotNull())
    summaries = col.mapInPandas(
        lambda it: _misra_gries(it, "key", k),
        "key string, count long, rows long")
    if materialize is not None:
        summaries = materialize(summaries)
    merged = summaries.groupBy("key").agg(F.sum("count").alias("est_count"))
    total = summaries.where(F.col("key").isNull()).select(F.sum("rows")).scalar()
    threshold = total * F.lit(min_share) - total / F.lit(k + 1)
    return merged.where(F.col("key").isNotNull() & (F.col("est_count") >= threshold))


def distinct_sketch(text: Column) -> Column:
    """Aggregate: a HyperLogLog sketch of the distinct non-null texts.

    A sketch of few texts takes a few bytes for each, so this suits many small
    groups, where ``approx_count_distinct`` reserves the full size for each group.
    """
    # Sketches skip empty texts, so every text gets a first character.
    return F.hll_sketch_agg(F.concat(F.lit("="), text), SKETCH_SIZE)


def seeded_fraction(keys: list[Column], fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of rows, decided by a hash of the row's
    keys and the seed: the same seed always picks the same rows, whatever
    the partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1_000_000))
    return bucket < F.lit(int(round(fraction * 1_000_000)))
