"""Equal-width histograms with optional capping and a marker statistic.

Rows are counted per group and value first, so a large group shrinks to its
distinct values before it is shuffled. From these counts one aggregate gives the
range, the cap percentile and the marker; it is joined back, each value finds its
bin, and bins are counted with a second grouped aggregate. The full bin grid
comes from ``sequence`` over the per-group range table, so empty bins appear
without any cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.operators.skew import with_key_values


def _edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    """Left edge of bin i: lo + i (hi - lo) / bins."""
    return lo + i.cast("double") * (hi - lo) / float(bins)


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of v with e_i <= v < e_(i+1), the maximum in the last bin.

    A first guess from the scaled offset is corrected by one against the
    exact edges, so values sitting on an edge land where the edges say.
    """
    guess = F.floor((v - lo) / (hi - lo) * bins).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    down = F.when((guess > 0) & (v < _edge(lo, hi, guess, bins)), guess - 1).otherwise(guess)
    return F.when((down < bins - 1) & (v >= _edge(lo, hi, down + 1, bins)), down + 1).otherwise(down)


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = (),
              cap_quantile: float | None = None, marker: str | None = None,
              marker_name: str | None = None) -> DataFrame:
    """Bin counts of ``value`` per group, every bin 0..bins-1 present.

    With ``cap_quantile`` values above the group's exact percentile are set
    to it first. A constant range is widened to lo - 0.5 .. hi + 0.5.
    ``marker`` ("median" or "mean") is taken over the uncapped values.
    """
    out_by = list(by)
    # A whole-table histogram is one group keyed by a constant.
    by = out_by or ["__all"]
    if not out_by:
        df = df.withColumn("__all", F.lit(0))
    v = F.col(value)
    n = F.col("__rows")
    cells = df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__rows"))
    aggs = [F.min(v).alias("__min"), F.max(v).alias("__max"), F.count(F.lit(1)).alias("__cells")]
    if cap_quantile is not None:
        aggs.append(F.percentile(v, cap_quantile, n).alias("__cap"))
    if marker == "median":
        aggs.append(F.percentile(v, 0.5, n).alias("__marker"))
    elif marker == "mean":
        aggs.append((F.sum(v * n) / F.sum(n)).alias("__marker"))
    stats = cells.groupBy(*by).agg(*aggs)
    if cap_quantile is not None:
        # The cap lies between min and max, so the capped range is min .. cap.
        stats = stats.withColumn("__max", F.least(F.col("__max"), F.col("__cap")))
    same = F.col("__min") == F.col("__max")
    stats = stats.withColumns({
        "__lo": F.when(same, F.col("__min") - 0.5).otherwise(F.col("__min")),
        "__hi": F.when(same, F.col("__max") + 0.5).otherwise(F.col("__max")),
    })
    if len(out_by) == 1:
        rows = with_key_values(cells, stats, out_by[0], "__cells", value)
    else:
        # A single row for the whole table, else one per group.
        rows = cells.join(F.broadcast(stats) if not out_by else stats, by)
    capped = C.clip_upper(v, F.col("__cap")) if cap_quantile is not None else v
    counts = (rows.withColumn("bin", bin_index(capped, F.col("__lo"), F.col("__hi"), bins))
              .groupBy(*by, "bin").agg(F.sum("__rows").alias("trials")))
    grid = stats.select(*by, "__lo", "__hi", *(["__marker"] if marker else []),
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    cols = [*out_by, F.col("bin").cast("int").alias("bin"),
            _edge(F.col("__lo"), F.col("__hi"), F.col("bin"), bins).alias("bin_start"),
            _edge(F.col("__lo"), F.col("__hi"), F.col("bin") + 1, bins).alias("bin_end"),
            F.coalesce(F.col("trials"), F.lit(0)).cast("bigint").alias("trials")]
    if marker:
        cols.append(F.col("__marker").alias(marker_name or f"{marker}_{value}"))
    return out.select(*cols)
