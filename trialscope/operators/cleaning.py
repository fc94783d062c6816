"""Cleaning and classification of raw registry rows.

Every step is a narrow, per-row transformation: cleaning never shuffles, so
it pipelines with the scan and with whatever consumes the cleaned table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.functions import columns as C
from trialscope.functions import rules

# Columns of the cleaned trial table, in order.
CLEAN_COLUMNS = (
    "nct_number", "sponsor", "collaborators", "phases", "study_status", "enrollment",
    "funder_type", "study_type", "start_date", "completion_date", "duration_months",
    "start_year", "log_enrollment", "phase_clean", "status_clean", "is_failed",
    "intervention_type", "masking_type", "allocation_type", "medical_domain",
)


def apply_null_tokens(raw: DataFrame) -> DataFrame:
    """Missing-value tokens in every string column become null; NaN enrollment too."""
    cols = []
    for field in raw.schema.fields:
        name = f"`{field.name}`"
        if isinstance(field.dataType, T.StringType):
            cols.append(C.null_token(F.col(name)).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(C.nan_to_null(F.col(name)).alias(field.name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def fill_collaborators(df: DataFrame) -> DataFrame:
    return df.withColumn("collaborators", F.coalesce(F.col("collaborators"), F.lit("None")))


def complete_condition():
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rules.CORE_COLUMNS])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drops rows with a null in any core column."""
    return df.where(complete_condition())


def raw_complete_condition(raw: DataFrame):
    """The core-column completeness test stated on raw columns, before null tokens.

    ``null_token(c) IS NOT NULL`` is ``c IS NOT NULL AND c NOT IN tokens``;
    in this form the scan can push the test into the Parquet reader.
    """
    conds = []
    for c in rules.CORE_COLUMNS:
        dtype = raw.schema[c].dataType
        if isinstance(dtype, T.StringType):
            conds.append(F.col(c).isNotNull() & ~F.col(c).isin(*rules.NULL_TOKENS))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            conds.append(F.col(c).isNotNull() & ~F.isnan(c))
        else:
            conds.append(F.col(c).isNotNull())
    return reduce(lambda a, b: a & b, conds)


def raw_equals(c: str, value: str):
    """``null_token(c) = value`` on the raw column (a token value matches nothing)."""
    if value in rules.NULL_TOKENS:
        return F.lit(False)
    return F.col(c) == value


def classify(df: DataFrame) -> DataFrame:
    """Adds the rule-based labels: phase, status, outcome, intervention, design, domain."""
    return df.withColumns({
        "phase_clean": C.phase_clean("phases"),
        "status_clean": C.status_clean("study_status"),
        "is_failed": C.is_failed("study_status"),
        "intervention_type": C.intervention_type("interventions"),
        "masking_type": C.masking_type("study_design"),
        "allocation_type": C.allocation_type("study_design"),
        "medical_domain": C.medical_domain("conditions"),
    })


def with_dates(df: DataFrame) -> DataFrame:
    """Parses both dates and derives duration, start year and log enrollment."""
    df = df.withColumns({
        "start_date": C.parse_date("start_date"),
        "completion_date": C.parse_date("completion_date"),
    })
    return df.withColumns({
        "duration_months": C.duration_months("start_date", "completion_date"),
        "start_year": F.year("start_date").cast("int"),
        "log_enrollment": C.log_enrollment("enrollment"),
    })


def positive_duration(df: DataFrame) -> DataFrame:
    """Keeps rows whose rounded duration is > 0 (also drops unparseable dates)."""
    return df.where(F.col("duration_months") > 0)


def clean_trials(raw: DataFrame) -> DataFrame:
    """The whole cleaning chain, raw export to cleaned trial table.

    Null tokens, collaborators filled, incomplete rows dropped, dates parsed,
    non-positive durations dropped, then the rule classes. Raw columns that
    are not part of the cleaned table (titles, summaries, designs, ...) are
    kept after the cleaned columns, so later jobs can still use them; Catalyst
    prunes whatever a query does not read.
    """
    df = apply_null_tokens(raw.where(raw_complete_condition(raw)))
    df = fill_collaborators(df)
    df = with_dates(df)
    df = positive_duration(df)
    df = classify(df)
    rest = [c for c in df.columns if c not in CLEAN_COLUMNS]
    return df.select(*CLEAN_COLUMNS, *rest)


def clean_table(cleaned: DataFrame) -> DataFrame:
    """Projection of a cleaned frame to the cleaned trial table columns."""
    return cleaned.select(*CLEAN_COLUMNS)


def text_classes(raw: DataFrame) -> DataFrame:
    """Labels, ranks and outcome for every raw row (no rows dropped)."""
    df = apply_null_tokens(raw.select("nct_number", "phases", "study_status",
                                      "interventions", "study_design"))
    return df.select(
        "nct_number",
        C.phase_clean("phases").alias("phase_clean"),
        C.phase_rank("phases").alias("phase_rank"),
        C.status_clean("study_status").alias("status_clean"),
        C.is_failed("study_status").alias("is_failed"),
        C.intervention_type("interventions").alias("intervention_type"),
        C.masking_type("study_design").alias("masking_type"),
        C.allocation_type("study_design").alias("allocation_type"))


def domain_classes(raw: DataFrame) -> DataFrame:
    """Medical domain of every raw row from its conditions text."""
    df = apply_null_tokens(raw.select("nct_number", "conditions"))
    return df.select("nct_number", "conditions", C.medical_domain("conditions").alias("medical_domain"))


def stage_counts(raw: DataFrame) -> DataFrame:
    """Rows surviving each cleaning stage, in one pass over the raw table."""
    nulled = apply_null_tokens(raw.select(*rules.CORE_COLUMNS, "study_status"))
    # Completeness looks at the date text as exported, before parsing.
    df = with_dates(nulled.withColumn("__complete", complete_condition()))
    complete = F.col("__complete")
    dated = complete & (F.col("duration_months") > 0)
    labelled = dated & C.is_failed("study_status").isNotNull()
    return df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(complete).alias("complete_rows"),
        F.count_if(dated).alias("dated_rows"),
        F.count_if(labelled).alias("modelling_rows"),
    )


def missing_report(raw: DataFrame) -> DataFrame:
    """Per raw column: missing count and percent (two decimals), only columns with any."""
    df = apply_null_tokens(raw)
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in names])
    stack = ", ".join(f"'{c}', `{c}`" for c in names)
    long = counts.selectExpr("__rows", f"stack({len(names)}, {stack}) as (column_name, missing)")
    return (long.where(F.col("missing") > 0)
            .select("column_name", F.col("missing").cast("bigint").alias("missing"),
                    C.round_half_even(F.col("missing") / F.col("__rows") * 100.0, 2)
                    .alias("missing_pct"))
            .orderBy(F.desc("missing"), "column_name"))
