"""Profiles of the cleaned trial table: counts, shares, yearly series, moments.

Each operator takes the cleaned trial table and an optional ``by`` list of
grouping columns (usually ``["sponsor"]``), so one job can profile every
sponsor at once. All are one aggregation pass with map-side partial
aggregation; exact medians buffer each group's distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.functions import rules
from trialscope.operators.grids import complete_grid

PHASE_LABELS = (*rules.PHASE_ORDER, rules.UNKNOWN_PHASE)
STATUS_LABELS = tuple(dict.fromkeys(rules.STATUSES.values()))
DOMAIN_LABELS = (*[d for d, _ in rules.MEDICAL_DOMAINS], rules.OTHER_DOMAIN)
CATEGORY_LABELS = {
    "phase_clean": PHASE_LABELS,
    "status_clean": STATUS_LABELS,
    "medical_domain": DOMAIN_LABELS,
    "intervention_type": (*rules.INTERVENTION_TYPES, rules.OTHER_INTERVENTION),
}


def _long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                 name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (row, column) holding the column's value as a string."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value))
                      for c in cols])
    return df.select(*by, F.inline(pairs))


def value_counts(trials: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Trials per non-null value of each column, all columns in one pass."""
    long = _long_values(trials, cols, by).where(F.col("value").isNotNull())
    return long.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("trials"))


def category_share(trials: DataFrame, dims: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Trials and percent of all trials (of the ``by`` group) per dimension value."""
    long = _long_values(trials, dims, by, "dimension", "category")
    counts = long.groupBy(*by, "dimension", "category").agg(F.count(F.lit(1)).alias("trials"))
    total = F.sum("trials").over(Window.partitionBy(*by, "dimension"))
    # Every trial has a value in each dimension (nulls included), so the
    # per-dimension sum is the group's trial count.
    return (counts.where(F.col("category").isNotNull())
            .withColumn("share_pct", F.col("trials") / total * 100.0)
            .select(*by, "dimension", "category", "trials", "share_pct"))


def yearly_volume(trials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return trials.groupBy(*by, "start_year").agg(F.count(F.lit(1)).alias("trials"))


def counts_by_year(trials: DataFrame, col: str, by: Sequence[str] = (),
                   categories: Sequence[str] | None = None) -> DataFrame:
    """Year x category counts, zero-filled over the years and categories present.

    Rows with a null category are left out before counting.
    """
    cells = (trials.where(F.col(col).isNotNull())
             .groupBy(*by, "start_year", col).agg(F.count(F.lit(1)).alias("trials")))
    cats = categories if categories is not None else CATEGORY_LABELS[col]
    return complete_grid(cells, ["start_year"], col, cats, {"trials": 0}, by)


def median_by_year(trials: DataFrame, value: str = "enrollment", by: Sequence[str] = (),
                   name: str = "median_enrollment") -> DataFrame:
    return trials.groupBy(*by, "start_year").agg(
        F.median(value).alias(name), F.count(F.lit(1)).alias("trials"))


def median_by_year_and(trials: DataFrame, col: str, value: str = "enrollment",
                       by: Sequence[str] = ()) -> DataFrame:
    """Median per year x category over the observed grid; empty cells are 0 with 0 trials."""
    cells = trials.groupBy(*by, "start_year", col).agg(
        F.median(value).alias("median_enrollment"), F.count(F.lit(1)).alias("trials"))
    return complete_grid(cells, ["start_year"], col, CATEGORY_LABELS[col],
                         {"median_enrollment": 0.0, "trials": 0}, by)


def approx_median_by_year_and(trials: DataFrame, col: str, value: str = "enrollment",
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median per observed year x category cell.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy), so huge groups never buffer their values.
    """
    return trials.groupBy("start_year", col).agg(
        F.count(F.lit(1)).alias("trials"),
        F.percentile_approx(value, 0.5, accuracy).alias("approx_median"))


def approx_quantiles(trials: DataFrame, by: Sequence[str], value: str = "enrollment",
                     quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from one sketch, so they are ordered."""
    qs = F.percentile_approx(value, list(quantiles), accuracy)
    out = trials.groupBy(*by).agg(F.count(F.lit(1)).alias("trials"), qs.alias("__q"))
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return out.select(*by, "trials", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def month_share(trials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    counts = (trials.withColumn("start_month", F.month("start_date").cast("int"))
              .groupBy(*by, "start_month").agg(F.count(F.lit(1)).alias("trials")))
    total = F.sum("trials").over(Window.partitionBy(*by))
    return counts.withColumn("share_pct", F.col("trials") / total * 100.0)


def numeric_summary(trials: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Min, max and exact median per numeric column, in one aggregation."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.median(v).alias(f"{c}__median")]
    wide = trials.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__min").alias("min_value"),
                              F.col(f"{c}__max").alias("max_value"),
                              F.col(f"{c}__median").alias("median_value")) for c in cols])
    return wide.select(F.inline(rows))


def sample_skewness(trials: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Adjusted Fisher-Pearson skewness; 0 for a constant column, null below 3 rows."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.skewness(c).alias(f"{c}__g"),
                 F.var_pop(c).alias(f"{c}__v")]
    wide = trials.agg(*aggs)

    def corrected(c: str) -> Column:
        n = F.col(f"{c}__n").cast("double")
        g = F.when(F.col(f"{c}__v") == 0, F.lit(0.0)).otherwise(F.col(f"{c}__g"))
        return F.when(n >= 3, g * F.sqrt(n * (n - 1)) / (n - 2))

    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__n").cast("bigint").alias("n"),
                              corrected(c).alias("skewness")) for c in cols])
    return wide.select(F.inline(rows))


def correlation_matrix(trials: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows with all columns known.

    Computed as covariance / (sd * sd) with a safe division, so zero variance
    or fewer than two rows give null rather than an error.
    """
    known = trials.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.stddev_samp(a).alias(f"sd__{a}"))
        for b in cols[i + 1:]:
            aggs.append(F.covar_samp(a, b).alias(f"cov__{a}__{b}"))
    wide = known.agg(*aggs)
    entries = []
    for a in cols:
        for b in cols:
            if a == b:
                corr = F.try_divide(F.col(f"sd__{a}") * F.col(f"sd__{a}"),
                                    F.col(f"sd__{a}") * F.col(f"sd__{a}"))
            else:
                x, y = (a, b) if cols.index(a) < cols.index(b) else (b, a)
                corr = F.try_divide(F.col(f"cov__{x}__{y}"), F.col(f"sd__{x}") * F.col(f"sd__{y}"))
            entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                    corr.alias("corr")))
    return wide.select(F.inline(F.array(*entries)))


def outcome_balance(trials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    out = trials.groupBy(*by).agg(
        F.count_if(F.col("status_clean") == "Completed").alias("completed"),
        F.count_if(F.col("status_clean") == "Terminated").alias("terminated"))
    known = F.col("completed") + F.col("terminated")
    return out.withColumn("failure_pct", F.try_divide(F.col("terminated") * 100.0, known))


def failure_by_phase(trials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Known-outcome totals, terminations and rounded failure percent per phase."""
    known = trials.where(F.col("is_failed").isNotNull())
    out = known.groupBy(*by, "phase_clean").agg(
        F.count(F.lit(1)).alias("total"), F.sum("is_failed").cast("bigint").alias("failed"))
    rate = C.round_half_even(F.col("failed") / F.col("total") * 100.0, 1)
    return (out.withColumn("failure_rate", rate)
            .withColumn("high_failure", F.col("failure_rate") > 20)
            .withColumn("phase_order", C.phase_order("phase_clean").cast("int")))


def domain_focus(trials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    out = trials.groupBy(*by, "medical_domain").agg(
        F.count(F.lit(1)).alias("trials"), (F.avg("is_failed") * 100.0).alias("failure_pct"))
    return out.withColumn("high_failure", F.coalesce(F.col("failure_pct") > 25, F.lit(False)))


def phase_funnel(trials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    staged = trials.where(F.col("phase_clean").isin(*rules.PHASE_ORDER))
    out = staged.groupBy(*by, "phase_clean").agg(F.count(F.lit(1)).alias("trials"))
    return out.select(*by, "phase_clean", C.phase_order("phase_clean").cast("int").alias("phase_order"),
                      "trials")


def completion_by_quartile(trials: DataFrame, value: str = "enrollment") -> DataFrame:
    """Completion rate per quartile of ``value`` among trials with a known outcome."""
    known = trials.where(F.col("is_failed").isNotNull())
    cuts = known.agg(F.percentile(value, [0.25, 0.5, 0.75]).alias("c")).scalar()
    v = F.col(value)
    quartile = (F.when(v <= cuts[0], 1).when(v <= cuts[1], 2).when(v <= cuts[2], 3)
                .otherwise(4))
    out = (known.withColumn("quartile", quartile.cast("int"))
           .groupBy("quartile").agg(F.count(F.lit(1)).alias("trials"),
                                    F.count_if(F.col("is_failed") == 0).alias("completed")))
    bounds = F.array(F.lit(None).cast("double"), cuts[0], cuts[1], cuts[2], F.lit(None).cast("double"))
    return out.select(
        "quartile",
        F.element_at(bounds, F.col("quartile")).alias("lower_cut"),
        F.element_at(bounds, F.col("quartile") + 1).alias("upper_cut"),
        "trials", "completed",
        (F.col("completed") / F.col("trials") * 100.0).alias("completion_pct"))


def directory(trials: DataFrame, col: str, bucket: Column | None = None) -> DataFrame:
    """Distinct non-null values sorted by code point, numbered from 1, with the total.

    Numbering uses bucketed running counts, so a directory of millions of
    names is not sorted in one task.
    """
    from trialscope.operators.ranking import positions, string_bucket

    distinct = trials.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = positions(distinct, [], [F.col(col)],
                         bucket if bucket is not None else string_bucket(F.col(col)))
    total = distinct.agg(F.count(F.lit(1))).scalar()
    return numbered.select(F.col("position").cast("bigint"), col, total.cast("bigint").alias("total"))


def clip_upper(df: DataFrame, col: str, quantile: float | None = None, value: float | None = None,
               by: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """Caps ``col`` at its exact per-group percentile, or at a constant; nulls stay null.

    The percentile is a grouped aggregate joined back on the group keys (one
    row per group), so each row is capped without a window over its group.
    """
    out = out or col
    by = list(by)
    if quantile is not None and by:
        capped = df.join(df.groupBy(*by).agg(F.percentile(col, quantile).alias("__cap")), by)
    elif quantile is not None:
        capped = df.withColumn("__cap", df.agg(F.percentile(col, quantile)).scalar())
    elif value is not None:
        capped = df.withColumn("__cap", F.lit(float(value)))
    else:
        raise ValueError("give a quantile or a value")
    return capped.withColumn(out, C.clip_upper(F.col(col), F.col("__cap"))).drop("__cap")


def preview(df: DataFrame, cols: Sequence[str], n: int = 8, order_by: str = "nct_number") -> DataFrame:
    """The first ``n`` rows by trial number (a per-partition top-n, then a merge)."""
    return df.orderBy(order_by).limit(n).select(*cols)
