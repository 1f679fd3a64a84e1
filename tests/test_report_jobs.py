"""Report jobs against their reference SQL."""

import os

import pytest
from compare import assert_same_rows

from obsmart.jobs import reports

UNORDERED = [
    "location_lookup", "latest_summaries", "latest_dates", "day_summary", "anomaly_span",
    "anomaly_total", "flag_details", "hourly_display", "calendar_heatmap",
]
ORDERED = ["locations_list", "day_hours", "day_anomalies", "month_counts", "anomaly_explorer"]


@pytest.mark.parametrize("name", UNORDERED + ORDERED)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_job_matches_sql(spark, name, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(getattr(reports, name)(spark, tables_dir), sql, tables_dir, ordered=name in ORDERED)


def test_daily_report_nests_one_row_per_summary_day(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    report = reports.daily_report(spark, tables_dir)
    rows = report.collect()
    from obsmart.jobs.inputs import Inputs

    summary = Inputs(spark, tables_dir).summary
    assert len(rows) == summary.count()
    for r in rows[:50]:
        assert len(r["hours"]) == r["summary"]["hours_observed"]
        assert [h["hour_ts_utc"] for h in r["hours"]] == sorted(h["hour_ts_utc"] for h in r["hours"])
        assert r["temperature_series"] == [h["temperature_c"] for h in r["hours"]]
        assert sum(len(hour["notes"]) for hour in r["flagged_hours"]) == r["summary"]["anomaly_count"]


def test_explorer_rejects_unknown_filters(spark):
    from obsmart.plans.reports import explorer_filter

    empty = spark.createDataFrame([], "location_id string, hour_ts_utc timestamp_ntz, variable string, z_score double")
    with pytest.raises(ValueError):
        explorer_filter(empty, variable="humidity")
    with pytest.raises(ValueError):
        explorer_filter(empty, z_sign="up")


def test_calendar_defaults_to_each_locations_newest_month(spark):
    from obsmart.jobs.inputs import Inputs
    from obsmart.plans.reports import calendar_heatmap

    import datetime as dt

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    inputs = Inputs(spark, tables_dir)
    today = dt.date(2026, 3, 20)
    cells = calendar_heatmap(inputs.summary, inputs.dim_location, None, today).collect()
    newest = {r["location_id"]: r["latest_date"] for r in reports.latest_dates(spark, tables_dir).collect()}
    by_location = {}
    for c in cells:
        by_location.setdefault(c["location_id"], []).append(c)
    assert set(by_location) == set(newest)
    for loc, rows in by_location.items():
        months = {(c["cell_date"].year, c["cell_date"].month) for c in rows if c["in_month"]}
        want = min(newest[loc].replace(day=1), today.replace(day=1)) if newest[loc] else today.replace(day=1)
        assert months == {(want.year, want.month)}
        assert rows and min(c["cell_date"] for c in rows).weekday() == 0 and max(c["cell_date"] for c in rows).weekday() == 6
        assert all(c["anomaly_count"] is None for c in rows if c["cell_date"] > today or not c["in_month"])
