"""Model features from cleaned trials: ranks, sponsor history and category codes.

Sponsor statistics are a grouped aggregate joined back on the sponsor, with the
rows of very large sponsors spread over many tasks. Category codes are tiny
lookup tables joined by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.functions import rules
from trialscope.operators.skew import with_key_values
from trialscope.operators.sponsors import history_rates, leave_one_out_history

# Columns whose codes are fitted on cleaned trials for the model features.
CODED_COLUMNS = {"intervention_type": "intervention_code", "medical_domain": "domain_code"}


def category_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Codes 0..k-1 per column in code-point order of its distinct non-null values.

    One small window per column over its distinct values; the tables are
    bounded by the number of categories, not by the number of rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    distinct = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return distinct.withColumn("code", code.cast("int"))


def encode(df: DataFrame, col: str, codes: DataFrame, out: str, broadcast: bool = True) -> DataFrame:
    """Adds the code of ``col``; values not in the table (or null) code 0."""
    table = codes.where(F.col("column_name") == col).select(
        F.col("value").alias("__value"), F.col("code").alias(out))
    table = F.broadcast(table) if broadcast else table
    joined = df.join(table, df[col] == table["__value"], "left").drop("__value")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("int"))


def with_rank_features(trials: DataFrame) -> DataFrame:
    return trials.withColumns({
        "phase_rank": C.phase_rank("phases"),
        "funder_rank": C.funder_rank("funder_type"),
        "masking_rank": C.masking_rank("masking_type"),
        "is_randomized": C.is_randomized("allocation_type"),
        "years_since_2005": C.years_since("start_year"),
    })


def with_features(trials: DataFrame, codes: DataFrame, history_from: DataFrame | None = None,
                  fill_nulls: bool = False) -> DataFrame:
    """All eleven features on every trial.

    Sponsor size and history rate come from ``history_from`` (default: the
    trials themselves). With ``fill_nulls`` a missing feature counts as 0.
    """
    hist = history_rates(history_from if history_from is not None else trials)
    out = with_rank_features(with_key_values(trials, hist, "sponsor", "sponsor_size", "nct_number"))
    for col, name in CODED_COLUMNS.items():
        out = encode(out, col, codes, name)
    out = out.withColumn("sponsor_size", F.col("sponsor_size").cast("bigint"))
    if fill_nulls:
        out = out.withColumns({f: F.coalesce(F.col(f), F.lit(0).cast(out.schema[f].dataType))
                               for f in rules.FEATURE_ORDER})
    return out


def modelling_rows(featured: DataFrame) -> DataFrame:
    """Labelled trials with the eleven features and the label, in the fixed order."""
    return (featured.where(F.col("is_failed").isNotNull())
            .select("nct_number", *rules.FEATURE_ORDER, F.col("is_failed").cast("int").alias("label")))


def primary_purpose(design) -> F.Column:
    """Text after 'Primary Purpose: ' up to the next '|', else UNKNOWN."""
    d = F.col(design) if isinstance(design, str) else design
    found = F.regexp_extract(d, r"Primary Purpose: ([^|]*)", 1)
    return F.when(d.contains("Primary Purpose: "), found).otherwise(F.lit("UNKNOWN"))


#: Columns coded for the features known at registration.
REGISTRATION_CODES = {"funder_type": "funder_code", "medical_domain": "domain_code",
                      "intervention_type": "intervention_code", "purpose": "purpose_code"}
REGISTRATION_FEATURES = ("log_enrollment10", "log_days10", "log_sponsor_volume10", "phase_rank",
                         *REGISTRATION_CODES.values(), "start_year", "sponsor_history")


def with_registration_features(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Trials (with sponsor_size and purpose) and the features known at registration but sponsor_history."""
    def log10_at_least_1(c):
        return F.log10(F.greatest(c.cast("double"), F.lit(1.0)))

    rows = rows.withColumns({
        "log_enrollment10": log10_at_least_1(F.col("enrollment")),
        "log_days10": log10_at_least_1(F.datediff("completion_date", "start_date")),
        "log_sponsor_volume10": log10_at_least_1(F.col("sponsor_size")),
        "phase_rank": C.phase_rank("phases")})
    for col, name in REGISTRATION_CODES.items():
        rows = encode(rows.drop(name), col, codes, name, broadcast=False)
    return rows


def registration_features(trials: DataFrame) -> DataFrame:
    """Ten features known at registration, with leave-one-out sponsor history.

    Codes are fitted on the labelled rows themselves; their tables depend on
    the data, so the planner decides how to join them.
    """
    sizes = trials.groupBy("sponsor").agg(F.count(F.lit(1)).alias("sponsor_size"))
    loo = leave_one_out_history(trials)
    rows = with_key_values(loo, sizes, "sponsor", "sponsor_size", "nct_number").withColumns({
        "purpose": primary_purpose("study_design"), "sponsor_history": F.col("loo_fail_rate")})
    rows = with_registration_features(rows, category_codes(rows, list(REGISTRATION_CODES)))
    return rows.select("nct_number", *REGISTRATION_FEATURES, F.col("is_failed").cast("int").alias("label"))
