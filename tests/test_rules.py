"""Hand-worked cases for the cleaning rules, labels and small statistics.

All rows are built here; the trial numbers, sponsors and texts are made up
for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.operators import cleaning, distributions, features, forecast, profiles, sponsors
from trialscope.sources.registry import REGISTRY_SCHEMA, conform


def raw_rows(spark, rows):
    """Registry rows from dicts; unspecified columns are null, core columns filled."""
    base = {"sponsor": "S01 Research", "phases": "PHASE2", "funder_type": "INDUSTRY",
            "study_type": "INTERVENTIONAL", "start_date": "01-01-2020", "completion_date": "01-01-2021",
            "enrollment": 50.0, "study_status": "COMPLETED"}
    full = []
    for i, r in enumerate(rows):
        row = {f.name: None for f in REGISTRY_SCHEMA.fields}
        row.update(base)
        row["nct_number"] = f"NCT{i:08d}"
        row.update(r)
        full.append(row)
    return spark.createDataFrame(full, REGISTRY_SCHEMA)


def one(df, col):
    return [r[col] for r in df.collect()]


def test_duration_rounding_and_positive_filter(spark):
    raw = raw_rows(spark, [
        {"start_date": "01-01-2020", "completion_date": "01-01-2021"},
        {"start_date": "01-01-2020", "completion_date": "02-01-2020"},
        {"start_date": "01-01-2020", "completion_date": "03-01-2020"},
    ])
    durations = one(cleaning.with_dates(raw), "duration_months")
    assert durations == [12.0, 0.0, 0.1]
    assert sorted(one(cleaning.clean_trials(raw), "duration_months")) == [0.1, 12.0]


@pytest.mark.parametrize("start,end", [("31-02-2015", "01-01-2016"), ("junk", "01-01-2016"),
                                       ("05-03-2010", "01-01-2009"), ("2010-03-05", "01-01-2016"),
                                       ("2010-03", "01-01-2016"), ("TBD", "01-01-2016")])
def test_bad_dates_drop(spark, start, end):
    raw = raw_rows(spark, [{"start_date": start, "completion_date": end}])
    assert cleaning.clean_trials(raw).count() == 0


def test_single_digit_day_and_month(spark):
    raw = raw_rows(spark, [{"start_date": "5-3-2010", "completion_date": "05-03-2011"}])
    row = cleaning.clean_trials(raw).first()
    assert str(row.start_date) == "2010-03-05" and row.start_year == 2010


def test_null_tokens_drop_and_fill(spark):
    raw = raw_rows(spark, [{"sponsor": "N/A"}, {"phases": "NA"}, {"enrollment": float("nan")},
                           {"collaborators": None}, {"collaborators": "None"}, {"sponsor": " S01 Research"}])
    clean = cleaning.clean_trials(raw)
    assert clean.count() == 3
    assert sorted(one(clean, "collaborators")) == ["None", "None", "None"]
    assert " S01 Research" in one(clean, "sponsor")


def test_phase_labels_and_ranks(spark):
    df = spark.createDataFrame([("EARLY_PHASE1",), ("phase1",), ("PHASE1|PHASE2",), (None,)], "p string")
    out = df.select(C.phase_clean("p").alias("l"), C.phase_rank("p").alias("r")).collect()
    assert [(r.l, r.r) for r in out] == [("Phase 1", 1.0), ("Unknown", 0.0), ("Phase 1/2", 1.5),
                                         ("Unknown", 0.0)]


def test_status_and_label(spark):
    df = spark.createDataFrame([("WITHDRAWN",), ("UNKNOWN",), ("TERMINATED",), ("COMPLETED",),
                                ("completed",)], "s string")
    out = df.select(C.status_clean("s").alias("l"), C.is_failed("s").alias("y")).collect()
    assert [(r.l, r.y) for r in out] == [(None, None), ("Unknown", None), ("Terminated", 1),
                                         ("Completed", 0), (None, None)]


def test_text_rules(spark):
    df = spark.createDataFrame([
        ("DRUG: A|BIOLOGICAL: B", "SINGLE_GROUP|Masking: NONE", "Lung Cancer"),
        ("DEVICE: drug pump", "Allocation: NON_RANDOMIZED", "Pulmonary Hypertension"),
        (None, "Masking: NONE", "Chronic Hives"),
        ("BEHAVIORAL: E", None, None),
    ], "i string, d string, c string")
    out = df.select(C.intervention_type("i").alias("it"), C.masking_type("d").alias("mt"),
                    C.allocation_type("d").alias("at"), C.medical_domain("c").alias("md")).collect()
    assert [tuple(r) for r in out] == [
        ("BIOLOGICAL", "SINGLE", "NA", "Oncology"),
        ("DRUG", "NONE", "NON_RANDOMIZED", "Cardiovascular"),
        ("OTHER", "NONE", "NA", "Infectious"),
        ("BEHAVIORAL", "NONE", "UNKNOWN", "Other"),
    ]


def test_risk_bands_and_labels(spark):
    df = spark.createDataFrame([(0.1999,), (0.2,), (0.4,), (0.289,)], "p double")
    out = df.select(C.risk_label("p").alias("l"), C.risk_level("p").alias("v"),
                    C.percent_label("p").alias("t")).collect()
    assert [r.l for r in out] == ["Low Risk", "Moderate Risk", "High Risk", "Moderate Risk"]
    assert [r.v for r in out] == ["LOW", "MODERATE", "HIGH", "MODERATE"]
    assert out[3].t == "28.9%"


def labelled(spark):
    rows = [("A", 1), ("A", 0), ("A", None), ("B", 0), ("B", 0), ("C", None)]
    return spark.createDataFrame(rows, "sponsor string, is_failed int").withColumn(
        "status_clean", F.when(F.col("is_failed") == 1, "Terminated").when(F.col("is_failed") == 0, "Completed")
    ).withColumns({"duration_months": F.lit(10.0), "enrollment": F.lit(100.0),
                   "nct_number": F.concat(F.lit("NCT"), F.monotonically_increasing_id().cast("string"))})


def test_sponsor_history_rates(spark):
    out = {r.sponsor: (r.sponsor_size, r.sponsor_hist_fail_rate)
           for r in sponsors.history_rates(labelled(spark)).collect()}
    assert out == {"A": (3, 0.5), "B": (2, 0.0), "C": (1, 0.25)}


def test_sponsor_without_outcomes(spark):
    t = labelled(spark)
    stats = {r.sponsor for r in sponsors.top_outcome_stats(t, 15).collect()}
    rates = {r.sponsor: r.failure_pct for r in sponsors.top_failure_rates(t, 10).collect()}
    card = {r.sponsor: r.failure_rate for r in sponsors.scorecard(t).collect()}
    assert "C" not in stats and rates["C"] is None and card["C"] == 0.0


def test_leave_one_out(spark):
    out = sponsors.leave_one_out_history(labelled(spark)).collect()
    by = sorted((r.sponsor, r.is_failed, r.loo_fail_rate) for r in out)
    assert by == [("A", 0, 1.0), ("A", 1, 0.0), ("B", 0, 0.0), ("B", 0, 0.0)]


@pytest.mark.parametrize("failed,total,rate", [(1, 16, 6.2), (17, 2000, 0.8)])
def test_failure_rate_rounding(spark, failed, total, rate):
    rows = [("Phase 2", 1 if i < failed else 0) for i in range(total)]
    df = spark.createDataFrame(rows, "phase_clean string, is_failed int")
    assert profiles.failure_by_phase(df).first().failure_rate == rate


def test_skewness_and_cap(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    skew = profiles.sample_skewness(df, ["x"]).first().skewness
    assert math.isclose(skew, 2.232396, abs_tol=1e-6)
    assert math.isclose(df.agg(F.percentile("x", 0.99)).first()[0], 96.16, abs_tol=1e-9)
    const = spark.createDataFrame([(3.0,)] * 4, "x double")
    assert profiles.sample_skewness(const, ["x"]).first().skewness == 0.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 4)], "v double")
    assert one(distributions.histogram(df, "v", 4).orderBy("bin"), "trials") == [1, 1, 1, 2]
    same = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    h = distributions.histogram(same, "v", 4).orderBy("bin").collect()
    assert [r.trials for r in h] == [0, 0, 2, 0]
    assert h[0].bin_start == 6.5 and math.isclose(h[-1].bin_end, 7.5)


def test_histogram_value_on_an_edge(spark):
    df = spark.createDataFrame([(0.1,), (5.1,), (100.1,)], "v double")
    bins = {r.bin: r.trials for r in distributions.histogram(df, "v", 20).collect() if r.trials}
    assert bins == {1: 1, 0: 1, 19: 1}


def test_linear_forecast_example(spark):
    series = spark.createDataFrame([(2021, 10), (2022, 8), (2023, 7), (2024, 3)], "start_year int, trials long")
    out = {r.year: r for r in forecast.linear_forecast(series, [], "trials").collect()}
    assert math.isclose(out[2025].slope, -2.2, abs_tol=1e-9)
    assert math.isclose(out[2025].forecast, 1.5, abs_tol=1e-9)
    assert out[2026].forecast == 0.0
    assert math.isclose(out[2026].upper, 1.314808, abs_tol=1e-6)
    assert math.isclose(out[2026].lower, -1.314808, abs_tol=1e-6)
    assert len(out) == 21


def test_forecast_needs_enough_points(spark):
    series = spark.createDataFrame([("D", 2020, 1.0), ("D", 2021, 2.0), ("D", 2022, 3.0)],
                                   "medical_domain string, start_year int, m double")
    assert forecast.linear_forecast(series, ["medical_domain"], "m", min_points=4).count() == 0


def test_compound_growth_example(spark):
    series = spark.createDataFrame([("D", 2015, 2), ("D", 2018, 3), ("D", 2023, 8)],
                                   "medical_domain string, start_year int, trials long")
    row = forecast.compound_growth(series, ["medical_domain"]).first()
    assert math.isclose(row.cagr, 100.0, abs_tol=1e-9) and row.latest_trials == 8 and row.growing


def test_ema_and_holt(spark):
    series = spark.createDataFrame([("D", 2020, 10), ("D", 2022, 20), ("D", 2023, 10)],
                                   "medical_domain string, start_year int, trials long")
    ema = {r.start_year: r.ema for r in forecast.ema(series, ["medical_domain"]).collect()}
    assert ema[2020] == 10.0 and math.isclose(ema[2022], 13.0) and math.isclose(ema[2023], 12.1)
    holt = {r.year: r.forecast for r in forecast.holt_forecast(series, ["medical_domain"]).collect()}
    # level/trend: (10, 10) -> (20, 10) -> (20, 7); forecasts 20 + 7 h
    assert math.isclose(holt[2024], 27.0) and math.isclose(holt[2043], 20 + 20 * 7.0)
    assert len(holt) == 20


def test_category_codes_and_unseen(spark):
    fit = spark.createDataFrame([("DRUG",), ("DEVICE",)], "intervention_type string")
    codes = features.category_codes(fit, ["intervention_type"])
    probe = spark.createDataFrame([("DEVICE",), ("DRUG",), ("GENETIC",)], "intervention_type string")
    out = features.encode(probe, "intervention_type", codes, "code").collect()
    assert {r.intervention_type: r.code for r in out} == {"DEVICE": 0, "DRUG": 1, "GENETIC": 0}


def test_conform_keeps_extra_columns(spark):
    df = spark.createDataFrame([Row(**{"NCT Number": "NCT1", "Enrollment": "12", "Extra Col": 5})])
    out = conform(df, REGISTRY_SCHEMA)
    assert out.first().enrollment == 12.0 and out.first().extra_col == "5"
    assert dict(out.dtypes)["extra_col"] == "string"


def test_clip_upper_and_preview(spark):
    df = spark.createDataFrame([(float(v), f"NCT{v:08d}") for v in (1, 2, 3, 4, 100)] + [(None, "NCT9")],
                               "x double, nct_number string")
    capped = sorted((r.x for r in profiles.clip_upper(df, "x", quantile=0.99).collect()),
                    key=lambda v: (v is None, v))
    assert capped[:4] == [1.0, 2.0, 3.0, 4.0] and math.isclose(capped[4], 96.16) and capped[5] is None
    assert [r.x for r in profiles.clip_upper(df, "x", value=2.0).orderBy("nct_number").collect()][:3] == [1.0, 2.0, 2.0]
    assert [r.nct_number for r in profiles.preview(df, ["nct_number"], 2).collect()] == ["NCT00000001", "NCT00000002"]


def test_sponsor_history_fitted_on_training_rows(spark):
    rows = spark.createDataFrame([("A", 1, True), ("A", 0, True), ("A", 1, False), ("B", 0, False)],
                                 "sponsor string, is_failed int, train boolean")
    train = rows.where("train")
    out = sponsors.sponsor_history(rows, train, leave_one_out=True, in_fit="train").collect()
    got = sorted((r.sponsor, r.is_failed, r.train, r.sponsor_history) for r in out)
    assert got == [("A", 0, True, 1.0), ("A", 1, False, 0.5), ("A", 1, True, 0.0), ("B", 0, False, 0.5)]


def test_csv_export_bound_by_header(spark, tmp_path):
    # A made-up two-row export with the registry's header spellings and an extra column.
    text = ('"NCT Number","Study Status","Sponsor","Phases","Enrollment","Funder Type","Study Type",'
            '"Start Date","Completion Date","Brief Summary","Extra Field"\n'
            '"NCT00000001","COMPLETED","S01 Research","PHASE2","52","INDUSTRY","INTERVENTIONAL",'
            '"05-03-2010","05-03-2011","line one\nline two","x"\n'
            '"NCT00000002","TERMINATED","NA","PHASE3","abc","NIH","INTERVENTIONAL",'
            '"01-01-2012","01-01-2013","","y"\n')
    path = tmp_path / "export.csv"
    path.write_text(text)
    from trialscope.sources.registry import read_trials
    raw = read_trials(spark, str(path), fmt="csv", multiline=True)
    assert dict(raw.dtypes)["enrollment"] == "double" and dict(raw.dtypes)["extra_field"] == "string"
    rows = {r.nct_number: r for r in raw.collect()}
    assert rows["NCT00000001"].enrollment == 52.0 and rows["NCT00000002"].enrollment is None
    assert rows["NCT00000001"].brief_summary == "line one\nline two"
    clean = cleaning.clean_trials(raw).collect()
    assert [r.nct_number for r in clean] == ["NCT00000001"]
