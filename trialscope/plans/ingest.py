"""Ingest jobs: read the registry export, clean and classify it, profile its gaps.

Each job takes a data folder holding one Parquet file per table and returns
a DataFrame. The SQL constants state the same results in plain SQL over
tables of the same names; they are used to test the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.functions import rules
from trialscope.operators import cleaning
from trialscope.session import output_dir
from trialscope.sources.registry import REGISTRY_SCHEMA, read_trials, table_path


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trials(spark, table_path(data_dir, "trial_registry"))


def load_trials(spark: SparkSession, data_dir: str, sponsor: str | None = None) -> DataFrame:
    """The cleaned trial table (all raw columns kept after the cleaned ones).

    With ``sponsor`` only that exact sponsor's trials; the test runs on the
    raw column, so the Parquet scan skips what it can.
    """
    raw = load_raw(spark, data_dir)
    if sponsor is not None:
        raw = raw.where(cleaning.raw_equals("sponsor", sponsor))
    return cleaning.clean_trials(raw)


def registry_ingest_clean(spark: SparkSession, data_dir: str, output: str | None = None,
                          fmt: str = "parquet", write: bool = True) -> DataFrame:
    """Clean the registry export, write it, and return the written table.

    ``output`` defaults to a new folder under the shared state root; with
    ``write=False`` the cleaned table is returned without writing. The
    written table is partitioned by start year, so year-range queries prune
    files, and sorted by sponsor within files. The rebalance hint lets
    adaptive execution split a heavy year over several writers instead of
    one task per year.
    """
    clean = cleaning.clean_trials(load_raw(spark, data_dir))
    if not write:
        return cleaning.clean_table(clean)
    output = output_dir(spark, output, "cleaned")
    writer = (clean.hint("rebalance", "start_year").sortWithinPartitions("start_year", "sponsor")
              .write.mode("overwrite").partitionBy("start_year"))
    if fmt == "parquet":
        writer.parquet(output)
        written = spark.read.parquet(output)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return cleaning.clean_table(written)


def trial_text_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.text_classes(load_raw(spark, data_dir))


def medical_domain_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.domain_classes(load_raw(spark, data_dir))


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_counts(load_raw(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.missing_report(load_raw(spark, data_dir))


# ---------------------------------------------------------------------------
# SQL statements of the same results, over a table named trial_registry.

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_TOKENS = _sql_list(rules.NULL_TOKENS)
_STRING_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields if f.name != "enrollment"]


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _first_keyword(expr: str, keywords, default: str) -> str:
    whens = " ".join(f"WHEN contains({expr}, '{k}') THEN '{k}'" for k in keywords)
    return f"CASE {whens} ELSE '{default}' END"


def _domain_case() -> str:
    whens = []
    for domain, kws in rules.MEDICAL_DOMAINS:
        cond = " OR ".join(f"contains(lower(conditions), '{k}')" for k in kws)
        whens.append(f"WHEN {cond} THEN '{domain}'")
    return f"CASE {' '.join(whens)} ELSE '{rules.OTHER_DOMAIN}' END"


def _phase_case() -> str:
    whens = " ".join(f"WHEN '{raw}' THEN '{label}'" for raw, (label, _) in rules.PHASES.items())
    return f"CASE phases {whens} ELSE '{rules.UNKNOWN_PHASE}' END"


def _status_case() -> str:
    whens = " ".join(f"WHEN '{raw}' THEN '{label}'" for raw, label in rules.STATUSES.items())
    return f"CASE study_status {whens} END"


_DATE_SHAPE = "'^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$'"

NULLED_REGISTRY_SQL = (
    "SELECT " + ", ".join(_nulled(c) for c in _STRING_COLUMNS)
    + ", CASE WHEN isnan(enrollment) THEN NULL ELSE enrollment END AS enrollment"
    + " FROM trial_registry"
)

_PARSED_SQL = (
    "SELECT *, "
    f"CASE WHEN regexp_matches(start_date, {_DATE_SHAPE}) "
    "THEN CAST(try_strptime(start_date, '%d-%m-%Y') AS DATE) END AS start_d, "
    f"CASE WHEN regexp_matches(completion_date, {_DATE_SHAPE}) "
    "THEN CAST(try_strptime(completion_date, '%d-%m-%Y') AS DATE) END AS end_d "
    "FROM nulled WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in rules.CORE_COLUMNS)
)

_CLEAN_SELECT_SQL = (
    "SELECT nct_number, sponsor, coalesce(collaborators, 'None') AS collaborators, phases, "
    "study_status, enrollment, funder_type, study_type, start_d AS start_date, "
    "end_d AS completion_date, "
    "round_even(date_diff('day', start_d, end_d) / 30.44::DOUBLE * 10, 0) / 10 AS duration_months, "
    "CAST(year(start_d) AS INTEGER) AS start_year, ln(1 + enrollment) AS log_enrollment, "
    f"{_phase_case()} AS phase_clean, {_status_case()} AS status_clean, "
    "CAST(CASE study_status WHEN 'TERMINATED' THEN 1 WHEN 'COMPLETED' THEN 0 END AS INTEGER) AS is_failed, "
    f"{_first_keyword('upper(interventions)', rules.INTERVENTION_TYPES, rules.OTHER_INTERVENTION)} "
    "AS intervention_type, "
    f"{_first_keyword('upper(study_design)', [m for m, _ in rules.MASKING_LEVELS], rules.NO_MASKING)} "
    "AS masking_type, "
    "CASE WHEN study_design IS NULL THEN 'UNKNOWN' "
    "WHEN contains(upper(study_design), 'NON_RANDOMIZED') THEN 'NON_RANDOMIZED' "
    "WHEN contains(upper(study_design), 'RANDOMIZED') THEN 'RANDOMIZED' ELSE 'NA' END AS allocation_type, "
    f"{_domain_case()} AS medical_domain, "
    "conditions, interventions, study_design "
    "FROM parsed"
)

# Common table expressions ending in "clean": the cleaned trial table.
CLEANED_TRIALS_CTE = (
    f"nulled AS ({NULLED_REGISTRY_SQL}), parsed AS ({_PARSED_SQL}), "
    f"clean0 AS ({_CLEAN_SELECT_SQL}), clean AS (SELECT * FROM clean0 WHERE duration_months > 0)"
)

_CLEAN_COLUMN_LIST = ", ".join(cleaning.CLEAN_COLUMNS)

REGISTRY_INGEST_CLEAN_SQL = f"WITH {CLEANED_TRIALS_CTE} SELECT {_CLEAN_COLUMN_LIST} FROM clean"

TRIAL_TEXT_CLASSIFICATION_SQL = (
    f"WITH nulled AS ({NULLED_REGISTRY_SQL}) SELECT nct_number, {_phase_case()} AS phase_clean, "
    "CASE phases " + " ".join(f"WHEN '{raw}' THEN {rank}" for raw, (_, rank) in rules.PHASES.items())
    + " ELSE 0.0 END::DOUBLE AS phase_rank, "
    f"{_status_case()} AS status_clean, "
    "CAST(CASE study_status WHEN 'TERMINATED' THEN 1 WHEN 'COMPLETED' THEN 0 END AS INTEGER) AS is_failed, "
    f"{_first_keyword('upper(interventions)', rules.INTERVENTION_TYPES, rules.OTHER_INTERVENTION)} "
    "AS intervention_type, "
    f"{_first_keyword('upper(study_design)', [m for m, _ in rules.MASKING_LEVELS], rules.NO_MASKING)} "
    "AS masking_type, "
    "CASE WHEN study_design IS NULL THEN 'UNKNOWN' "
    "WHEN contains(upper(study_design), 'NON_RANDOMIZED') THEN 'NON_RANDOMIZED' "
    "WHEN contains(upper(study_design), 'RANDOMIZED') THEN 'RANDOMIZED' ELSE 'NA' END AS allocation_type "
    "FROM nulled"
)

MEDICAL_DOMAIN_CLASSIFICATION_SQL = (
    f"WITH nulled AS ({NULLED_REGISTRY_SQL}) "
    f"SELECT nct_number, conditions, {_domain_case()} AS medical_domain FROM nulled"
)

CLEANING_STAGE_COUNTS_SQL = (
    f"WITH {CLEANED_TRIALS_CTE} SELECT "
    "(SELECT count(*) FROM trial_registry) AS raw_rows, "
    "(SELECT count(*) FROM parsed) AS complete_rows, "
    "(SELECT count(*) FROM clean) AS dated_rows, "
    "(SELECT count(*) FROM clean WHERE is_failed IS NOT NULL) AS modelling_rows"
)

MISSING_VALUE_REPORT_SQL = (
    f"WITH nulled AS ({NULLED_REGISTRY_SQL}), "
    "long AS (UNPIVOT (SELECT " + ", ".join(
        f"count(*) FILTER (WHERE {f.name} IS NULL) AS {f.name}" for f in REGISTRY_SCHEMA.fields)
    + " FROM nulled) ON COLUMNS(*) INTO NAME column_name VALUE missing) "
    "SELECT column_name, CAST(missing AS BIGINT) AS missing, "
    "round_even(missing / (SELECT count(*) FROM trial_registry) * 100 * 100, 0) / 100 AS missing_pct "
    "FROM long WHERE missing > 0"
)
