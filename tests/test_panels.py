"""Reports and dashboards as long tables: their SQL, one sponsor against all, and the single-panel jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from trialscope.operators import profiles, risk
from trialscope.operators.panels import dashboard_panels
from trialscope.plans import panels
from trialscope.plans.risk import scored_stand_in
from trialscope.session import cut_lineage

HOT = panels.DEFAULT_SPONSOR


def test_panels_of_requested_sponsors(spark, data_dir):
    assert assert_same_rows(panels.sponsor_report_panels(spark, data_dir), panels.SPONSOR_REPORT_PANELS_SQL, data_dir) > 0


def test_report_of_one_sponsor(spark, data_dir, tmp_path):
    report = panels.single_sponsor_report(spark, data_dir, output=str(tmp_path))
    assert_same_rows(report, panels.SINGLE_SPONSOR_REPORT_SQL, data_dir)
    assert os.listdir(tmp_path) == ["Halvoren_Biopharma_AG"]


def test_unknown_sponsor_gets_suggestions(spark, data_dir):
    rows = panels.single_sponsor_report(spark, data_dir, HOT.lower()).collect()
    assert len(rows) == 20 and {r.panel for r in rows} == {"suggestions"}
    assert max(rows, key=lambda r: r.value).item == HOT


@pytest.fixture(scope="module")
def scored(spark, data_root):
    return cut_lineage(scored_stand_in(spark, os.path.join(data_root, "odd")))


@pytest.fixture(scope="module")
def dashboards(scored):
    return cut_lineage(dashboard_panels(scored))


def test_dashboard_of_one_sponsor(scored, dashboards):
    one, same = dashboard_panels(scored.where(F.col("sponsor") == HOT)), dashboards.where(F.col("sponsor") == HOT)
    one, same = ({tuple(r)[:-1]: r.value for r in df.collect()} for df in (one, same))
    assert one == pytest.approx(same)
    assert len({panel for _, panel, _, _ in one}) == 11


def test_dashboard_values(scored, dashboards):
    keys = dashboards.groupBy("sponsor", "panel", "item", "measure").count()
    assert keys.where("count > 1").isEmpty()

    def panel(name, measure):
        return {(r.sponsor, r.item): r.value for r in dashboards.where((F.col("panel") == name) & (F.col("measure") == measure)).collect()}

    volumes = {(r.sponsor, str(r.start_year)): r.trials for r in profiles.yearly_volume(scored, ["sponsor"]).collect()}
    assert panel("enrollment_trend", "trials") == volumes
    card = {(r.sponsor, ""): r.high_risk for r in risk.risk_scorecard(scored).collect()}
    assert panel("scorecard", "high_risk") == card
    first = scored.where((F.col("sponsor") == HOT) & F.col("status_clean").isin("Active", "Completed", "Unknown")).agg(
        F.max("predicted_failure_prob")).first()[0]
    top = {i: v for (s, i), v in panel("top_risk", "p").items() if s == HOT}
    assert len(top) == 10 and next(v for i, v in top.items() if i.startswith("1|NCT")) == first
