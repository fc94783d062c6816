"""Histogram bins against a brute-force reading of the edge definition."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialscope.operators.distributions import histogram


def brute_force_bins(values, bins):
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
    counts = [0] * bins
    for v in values:
        for i in range(bins):
            if edges[i] <= v < edges[i + 1] or (i == bins - 1 and v >= edges[i]):
                counts[i] += 1
                break
    return counts


numbers = st.one_of(st.integers(-1000, 1000).map(lambda k: k / 10),
                    st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))


@settings(max_examples=25, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=60), st.integers(1, 25))
def test_bins_match_brute_force(spark, values, bins):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r.trials for r in histogram(df, "v", bins).orderBy("bin").collect()]
    assert got == brute_force_bins([float(v) for v in values], bins)
    assert sum(got) == len(values)


def test_edge_values_land_on_their_edge(spark):
    # Every value is an exact bin edge of the range 0.1 .. 100.1.
    bins = 20
    edges = [0.1 + i * (100.1 - 0.1) / bins for i in range(bins + 1)]
    df = spark.createDataFrame([(e,) for e in edges], "v double")
    got = [r.trials for r in histogram(df, "v", bins).orderBy("bin").collect()]
    assert got == brute_force_bins(edges, bins)
    assert df.agg(F.count("v")).first()[0] == sum(got)
