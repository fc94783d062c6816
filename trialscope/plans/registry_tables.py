"""Tables kept beside the registry export: what cleaning drops, current records, changes, previews.

Written tables go to the ``output`` given, or to a new folder under the shared
state root, and are returned as read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.functions import rules
from trialscope.operators import cleaning
from trialscope.operators.ranking import top_n
from trialscope.plans.ingest import (_DATE_SHAPE, CLEANED_TRIALS_CTE, NULLED_REGISTRY_SQL, load_raw,
                                     load_trials, registry_ingest_clean)
from trialscope.session import output_dir

CLEANED_SCHEMA = (
    "nct_number string, sponsor string, collaborators string, phases string, study_status string, "
    "enrollment double, funder_type string, study_type string, start_date date, completion_date date, "
    "duration_months double, log_enrollment double, phase_clean string, status_clean string, is_failed int, "
    "intervention_type string, masking_type string, allocation_type string, medical_domain string, start_year int")


def read_cleaned(spark: SparkSession, path: str, first_year: int | None = None,
                 last_year: int | None = None) -> DataFrame:
    """The written cleaned table, or its trials of some start years; other years' files aren't read."""
    trials = cleaning.clean_table(spark.read.schema(CLEANED_SCHEMA).parquet(path))
    if first_year is not None:
        trials = trials.where(F.col("start_year") >= first_year)
    if last_year is not None:
        trials = trials.where(F.col("start_year") <= last_year)
    return trials


def partition_counts(trials: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """How many start years a table has, and how many of them a year range reads and prunes."""
    inside = F.count_if(F.col("start_year").between(first_year, last_year))
    return trials.select("start_year").distinct().agg(
        F.count(F.lit(1)).alias("total"), inside.alias("read"), (F.count(F.lit(1)) - inside).alias("pruned"))


def cleaned_table_reload(spark: SparkSession, data_dir: str, first_year: int | None = None,
                         last_year: int | None = None, output: str | None = None,
                         counts_output: str | None = None) -> DataFrame:
    """Write the cleaned table by start year and read it back, with the partition counts beside it.

    The counts are for the years asked for, 2015 to 2024 by default.
    """
    output = output_dir(spark, output, "cleaned")
    registry_ingest_clean(spark, data_dir, output)
    counts = partition_counts(read_cleaned(spark, output), 2015 if first_year is None else first_year,
                              2024 if last_year is None else last_year)
    counts.write.mode("overwrite").parquet(output_dir(spark, counts_output, "partition-counts"))
    return read_cleaned(spark, output, first_year, last_year)


def dropped_records(raw: DataFrame) -> DataFrame:
    """The rows that cleaning drops, with all reasons: gaps first, then unreadable dates, then the duration."""
    start, end = C.parse_date("start_date"), C.parse_date("completion_date")
    rows = cleaning.apply_null_tokens(raw).select(
        "*", start.alias("__start"), end.alias("__end"), C.duration_months(start, end).alias("__months"))
    found = [F.when(F.col(c).isNull(), f"{c}: missing") for c in rules.CORE_COLUMNS]
    found += [F.when(F.col(c).isNotNull() & F.col(parsed).isNull(), f"{c}: invalid")
              for c, parsed in (("start_date", "__start"), ("completion_date", "__end"))]
    found.append(F.when(F.col("__months") <= 0, "duration: not positive"))
    return rows.select("nct_number", "sponsor", "start_date", "completion_date", "enrollment",
                       F.array_compact(F.array(*found)).alias("reasons")).where(F.size("reasons") > 0)


def dropped_trial_records(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine of the registry rows that the cleaned table lacks."""
    output = output_dir(spark, output, "dropped")
    dropped_records(load_raw(spark, data_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def current_records(records: DataFrame) -> DataFrame:
    """The latest whole record of every trial number.

    Of records with the same date the first by column values stays, so the
    result depends neither on row order nor on how an export was cut. The
    smallest struct is found before the shuffle too: a trial exported very
    often sends one row per task.
    """
    columns = [*cleaning.CLEAN_COLUMNS, "last_updated"]
    age = F.coalesce(-F.unix_date("last_updated"), F.lit(2**31 - 1))
    best = records.groupBy("nct_number").agg(F.min(F.struct(age.alias("age"), *columns)).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) for c in columns])


def current_trial_table(spark: SparkSession, data_dir: str, current: str | None = None,
                        output: str | None = None) -> DataFrame:
    """One current record per trial; ``current`` is an earlier result that the export is merged into.

    The merged table is written to a folder of its own, so a failed run leaves
    the earlier one as it was.
    """
    records = load_trials(spark, data_dir).select(
        *cleaning.CLEAN_COLUMNS, C.parse_date("last_update_posted").alias("last_updated"))
    if current is not None:
        records = records.unionByName(spark.read.parquet(current))
    output = output_dir(spark, output, "current-trials")
    current_records(records).write.parquet(output)
    return spark.read.parquet(output)


def trial_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of status or planned size from one registry update of a trial to the next."""
    rows = cleaning.apply_null_tokens(load_raw(spark, data_dir)).select(
        "nct_number", C.parse_date("last_update_posted").alias("changed_on"), "study_status", "enrollment")
    versions = (rows.where(F.col("changed_on").isNotNull()).groupBy("nct_number", "changed_on")
                .agg(F.min(F.struct("study_status", "enrollment")).alias("new")))
    by_date = Window.partitionBy("nct_number").orderBy("changed_on")
    pairs = versions.withColumn("old", F.lag("new").over(by_date))
    return pairs.where(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).select(
        "nct_number", "changed_on", F.col("old.study_status").alias("old_status"),
        F.col("new.study_status").alias("new_status"), F.col("old.enrollment").alias("old_enrollment"),
        F.col("new.enrollment").alias("new_enrollment"))


TRIAL_CHANGE_LOG_SQL = f"""WITH nulled AS ({NULLED_REGISTRY_SQL}),
dated AS (SELECT nct_number, study_status, enrollment, CASE WHEN regexp_matches(last_update_posted, {_DATE_SHAPE})
                 THEN CAST(try_strptime(last_update_posted, '%d-%m-%Y') AS DATE) END AS day FROM nulled),
versions AS (SELECT * FROM dated WHERE day IS NOT NULL QUALIFY row_number() OVER (
               PARTITION BY nct_number, day ORDER BY study_status COLLATE C NULLS FIRST, enrollment NULLS FIRST) = 1),
pairs AS (SELECT *, lag(day) OVER w AS before, lag(study_status) OVER w AS old_status,
                 lag(enrollment) OVER w AS old_enrollment
          FROM versions WINDOW w AS (PARTITION BY nct_number ORDER BY day))
SELECT nct_number, day AS changed_on, old_status, study_status AS new_status, old_enrollment,
       enrollment AS new_enrollment
FROM pairs WHERE before IS NOT NULL
  AND (old_status IS DISTINCT FROM study_status OR old_enrollment IS DISTINCT FROM enrollment)"""


PREVIEW_COLUMNS = ("nct_number", "sponsor", "phase_clean", "medical_domain", "status_clean")


def trial_preview(spark: SparkSession, data_dir: str, n: int = 8,
                  columns: Sequence[str] = PREVIEW_COLUMNS) -> DataFrame:
    """The first ``n`` cleaned trials by number, ties by the other columns shown."""
    order = ["nct_number", *[c for c in columns if c != "nct_number"]]
    first = top_n(load_trials(spark, data_dir).select(*order), n, [F.asc(c) for c in order], "position")
    return first.select("position", *columns)


TRIAL_PREVIEW_SQL = f"""WITH {CLEANED_TRIALS_CTE},
ranked AS (SELECT *, row_number() OVER (ORDER BY {', '.join(f'{c} COLLATE C NULLS FIRST' for c in PREVIEW_COLUMNS)})
           AS k FROM clean)
SELECT CAST(k AS INTEGER) AS position, {', '.join(PREVIEW_COLUMNS)} FROM ranked WHERE k <= 8"""


def sponsor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a sponsor with the most used one.

    Spellings that differ only in white space and letter case belong together.
    Trials are counted per spelling first, so the window sees names, not trials.
    """
    names = load_trials(spark, data_dir).groupBy("sponsor").agg(F.count(F.lit(1)).alias("trials"))
    same = F.lower(F.trim(F.regexp_replace("sponsor", r"(?U)\s+", " ")))
    group = Window.partitionBy("name")
    return names.withColumn("name", same).select(
        "sponsor", F.first("sponsor").over(group.orderBy(F.desc("trials"), "sponsor")).alias("main_name"),
        "trials", F.count(F.lit(1)).over(group).alias("spellings"), F.sum("trials").over(group).alias("group_trials"))


SPONSOR_NAME_VARIANTS_SQL = rf"""WITH {CLEANED_TRIALS_CTE},
names AS (SELECT sponsor, count(*) AS trials, lower(trim(regexp_replace(sponsor,
            '[\s\v\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+',
            ' ', 'g'))) AS name FROM clean GROUP BY sponsor)
SELECT sponsor, first_value(sponsor) OVER (PARTITION BY name ORDER BY trials DESC, sponsor COLLATE C) AS main_name,
       trials::BIGINT AS trials, count(*) OVER (PARTITION BY name)::BIGINT AS spellings,
       sum(trials) OVER (PARTITION BY name)::BIGINT AS group_trials FROM names"""
