"""Report panels as one long table, a row for each item shown.

All category panels come from a single pass: grouping sets count every
dimension at once, next to the known outcomes that the failure panel needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.functions import columns as C
from trialscope.operators import distributions, profiles, risk, sponsors

BY = ["sponsor"]
DIMENSIONS = ["start_year", "phase_clean", "intervention_type", "medical_domain", "funder_type"]
ITEM_COLUMNS = ["sponsor", "panel", "item", "value", "bin_start", "bin_end", "marker"]


def category_panels(trials: DataFrame) -> DataFrame:
    """Panels volume, phases, interventions, domains, funders and failure_by_phase of every sponsor."""
    counted = trials.groupingSets([["sponsor", d] for d in DIMENSIONS], "sponsor", *DIMENSIONS).agg(
        F.count("*").alias("trials"), F.count("is_failed").alias("known"), F.sum("is_failed").alias("failed"),
        *[F.grouping(d).alias(f"no_{d}") for d in DIMENSIONS])
    shown = {d: F.col(f"no_{d}") == 0 for d in DIMENSIONS}
    dimension = F.coalesce(*[F.when(here, d) for d, here in shown.items()])
    item = F.coalesce(*[F.when(here, F.col(d).cast("string")) for d, here in shown.items()])
    failure = C.round_half_even(F.try_divide(F.col("failed"), F.col("known")) * 100.0, 1)
    rows = counted.select("sponsor", dimension.alias("dimension"), item.alias("item"), "trials", "known", "failed")
    total = F.sum("trials").over(Window.partitionBy("sponsor", "dimension"))
    rows = rows.withColumn("share", F.col("trials") / total * 100.0)

    def panel(name: str, value, of: str, condition=F.lit(True)):
        return F.when((F.col("dimension") == of) & condition, F.struct(F.lit(name).alias("panel"), value.alias("value")))

    count = F.col("trials").cast("double")
    panels = F.array_compact(F.array(
        panel("volume", count, "start_year"), panel("phases", F.col("share"), "phase_clean"),
        panel("failure_by_phase", failure, "phase_clean", F.col("known") > 0),
        panel("interventions", F.col("share"), "intervention_type"), panel("domains", count, "medical_domain"),
        panel("funders", count, "funder_type")))
    return rows.select("sponsor", "item", F.explode(panels).alias("of")).select("sponsor", "of.panel", "item", "of.value")


def report_panels(trials: DataFrame) -> DataFrame:
    """The nine report panels of every sponsor: (sponsor, panel, item, value, bin_start, bin_end, marker)."""
    trend = profiles.median_by_year(trials, by=BY).select(
        "sponsor", F.lit("enrollment_trend").alias("panel"), F.col("start_year").cast("string").alias("item"),
        F.col("median_enrollment").alias("value"))
    out = category_panels(trials).unionByName(trend)
    for name, column, cap in (("enrollment_histogram", "log_enrollment", None), ("duration_histogram", "duration_months", 0.95)):
        bins = distributions.histogram(trials, column, 20, BY, cap_quantile=cap, marker="median", marker_name="marker")
        out = out.unionByName(bins.select(
            "sponsor", F.lit(name).alias("panel"), F.col("bin").cast("string").alias("item"),
            F.col("trials").cast("double").alias("value"), "bin_start", "bin_end", "marker"), allowMissingColumns=True)
    return out.select(*ITEM_COLUMNS)


def melted(panel: DataFrame, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """(sponsor, panel, item, measure, value): a row for each numeric column of ``panel`` outside its keys."""
    measures = [f.name for f in panel.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return panel.select("sponsor", F.lit(name).alias("panel"), item.alias("item"), F.inline(values))


def dashboard_panels(scored: DataFrame, prob: str = "predicted_failure_prob") -> DataFrame:
    """The risk dashboard of every sponsor, a scorecard and ten panels, as ``melted`` rows."""
    shares = profiles.category_share(scored, ["intervention_type", "funder_type"], BY)
    riskiest = risk.top_risk_trials(scored, 10, BY, prob, extra=[prob])
    panels = [
        melted(risk.risk_scorecard(scored, BY, prob), "scorecard"),
        melted(profiles.counts_by_year(scored, "status_clean", BY), "status_by_year", ["start_year", "status_clean"]),
        melted(risk.risk_level_share(scored, BY), "risk_share", ["risk_level"]),
        melted(risk.actual_vs_predicted(scored, BY, prob), "actual_vs_predicted", ["phase_clean"]),
        melted(profiles.domain_focus(scored, BY), "domains", ["medical_domain"]),
        melted(distributions.histogram(scored, prob, 20, BY, marker="mean", marker_name="mean_prob"), "probabilities", ["bin"]),
        melted(profiles.median_by_year(scored, by=BY), "enrollment_trend", ["start_year"]),
        melted(riskiest.select("sponsor", "rank", "nct_number", F.col(prob).alias("p")), "top_risk", ["rank", "nct_number"]),
        melted(shares.where("dimension = 'intervention_type'"), "interventions", ["category"]),
        melted(shares.where("dimension = 'funder_type'"), "funders", ["category"]),
        melted(profiles.phase_funnel(scored, BY), "phase_funnel", ["phase_clean"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def scorecard_items(trials: DataFrame) -> DataFrame:
    """The sponsor scorecard as rows of the panel ``scorecard``."""
    return melted(sponsors.scorecard(trials, BY), "scorecard").select("sponsor", "panel", F.col("measure").alias("item"), "value")
