"""Edge cases on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.functions import compass_point, condition_group, is_daylight, weather_label, z_score
from obsmart.operators.merge import SchemaDrift, upsert_by_key
from obsmart.plans import marts, pipeline, quality, raw, staging

BASE = dt.datetime(2026, 3, 1, 14, 0)


def fact_frame(spark, rows):
    """rows: (location_id, hour, temperature, wind_direction, weather_code, ingested_at) tuples."""
    data = []
    for loc, hour, temp, wdir, code, ingested in rows:
        data.append((loc, hour, hour.date(), True, temp, 50.0, temp, 0.0, code, 1000.0, 990.0, 10.0, 5.0, wdir,
                     ingested or dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(data, schemas.FACT)


def test_daylight_around_sunrise_noon_and_midnight(spark):
    # Solar noon is at 12 h - longitude / 15; at the March equinox the sun is up
    # for the six hours on either side of it, wherever one is.
    cases = [
        (40.0, 15.0, "2026-03-22 04:30", False),
        (40.0, 15.0, "2026-03-22 05:30", True),
        (-40.0, 15.0, "2026-03-22 16:30", True),
        (-40.0, 15.0, "2026-03-22 17:30", False),
        (10.0, 105.0, "2026-10-05 05:00", True),
        (10.0, 105.0, "2026-10-05 17:00", False),
        (70.0, 30.0, "2026-01-01 10:00", False),
        (-70.0, 30.0, "2026-01-01 22:00", True),
    ]
    df = spark.createDataFrame(
        [(a, b, dt.datetime.strptime(t, "%Y-%m-%d %H:%M"), want) for a, b, t, want in cases],
        "lat double, lon double, ts timestamp_ntz, want boolean",
    )
    got = df.select(is_daylight(F.col("lat"), F.col("lon"), F.col("ts")).alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_z_score_and_zero_deviation(spark):
    row = spark.range(1).select(
        z_score(F.lit(3.5), F.lit(-4.0), F.lit(2.5)).alias("z"),
        z_score(F.lit(3.5), F.lit(-4.0), F.lit(0.0)).alias("flat"),
    ).first()
    assert row["z"] == 3.0
    assert row["flat"] is None


def _series(spark, values, start=BASE, step_days=1, loc="a"):
    rows = [(loc, start + dt.timedelta(days=i * step_days), v, 180.0, 1, None) for i, v in enumerate(values)]
    return fact_frame(spark, rows)


def _temp_flags(spark, fact, **kw):
    return marts.anomalies(staging.fact_rows(fact), **kw).where("variable = 'temperature_c'").collect()


def test_fourteen_comparables_needed(spark):
    base = [10.0, 11.0] * 7
    assert len(_temp_flags(spark, _series(spark, base[:13] + [40.0]))) == 0
    flags = _temp_flags(spark, _series(spark, base + [40.0]))
    assert len(flags) == 1 and flags[0]["comparable_obs_count"] == 14


def test_negative_z_and_exact_threshold(spark):
    base = [10.0, 12.0] * 7
    flags = _temp_flags(spark, _series(spark, base + [-20.0]))
    assert len(flags) == 1 and flags[0]["z_score"] < 0
    # The threshold is inclusive and needs the minimum count.
    from obsmart.operators.seasonal import flag_outliers

    scored = spark.createDataFrame(
        [(13.0, 10.0, 1.0, 14), (12.9, 10.0, 1.0, 14), (13.0, 10.0, 1.0, 13), (7.0, 10.0, 1.0, 20)],
        "v double, baseline_mean double, baseline_std double, comparable_obs_count bigint",
    )
    got = sorted(r["z_score"] for r in flag_outliers(scored, "v", 14, 3.0).collect())
    assert got == [-3.0, 3.0]


def test_window_includes_exactly_lookback_days(spark):
    # One value per day for 20 days, the last scored 7 days later; a 7-day window
    # sees the value exactly 7 days earlier and nothing older.
    vals = [(BASE + dt.timedelta(days=i), 10.0 + (i % 2)) for i in range(5)]
    vals.append((BASE + dt.timedelta(days=11), 99.0))
    fact = fact_frame(spark, [("a", t, v, 1.0, 1, None) for t, v in vals])
    scored = marts.seasonal_baseline(staging.fact_rows(fact), lookback_days=7)
    last = scored.where("variable = 'temperature_c'").orderBy(F.col("hour_ts_utc").desc()).first()
    assert last["comparable_obs_count"] == 1  # only day 4 is within [day 4, day 11)


def test_constant_baseline_never_flags(spark):
    assert _temp_flags(spark, _series(spark, [10.0] * 20 + [500.0])) == []


def test_earlier_hours_of_other_hour_of_day_are_not_comparables(spark):
    fact = _series(spark, [10.0, 11.0] * 8)
    other = fact_frame(spark, [("a", BASE + dt.timedelta(days=20, hours=1), 90.0, 1.0, 1, None)])
    flags = marts.anomalies(staging.fact_rows(fact.unionByName(other))).collect()
    assert all(r["hour_ts_utc"].hour == 14 for r in flags)


def test_mode_tie_takes_smallest_and_all_null_day_keeps_row(spark):
    day = BASE.replace(hour=0)
    rows = [("a", day + dt.timedelta(hours=h), None, [90.0, 270.0][h % 2], [3, 1][h % 2], None) for h in range(4)]
    modes = marts.dominant_values(fact_frame(spark, rows)).first()
    assert modes["dominant_wind_direction_deg"] == 90.0 and modes["dominant_weather_code"] == 1
    rollup = marts.daily_rollup(fact_frame(spark, rows)).first()
    assert rollup["temp_c_avg"] is None and rollup["hours_observed"] == 4


def test_null_rate_one_of_24_passes_two_fail(spark):
    day = BASE.replace(hour=0)

    def day_rows(loc, nulls):
        return [(loc, day + dt.timedelta(hours=h), None if h < nulls else 5.0, 1.0, 1, None) for h in range(24)]

    fact = fact_frame(spark, day_rows("one", 1) + day_rows("two", 2))
    bad = quality.null_rates(staging.fact_rows(fact)).collect()
    assert {(r["location_id"], r["column_name"]) for r in bad} == {("two", "temperature_c"), ("two", "apparent_temperature_c")}


def test_fact_rows_keep_newest_and_break_ties_on_columns(spark):
    t = BASE
    old = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    new = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    fact = fact_frame(spark, [("a", t, 1.0, 1.0, 1, old), ("a", t, 2.0, 1.0, 1, new), ("b", t, None, 1.0, 1, new), ("b", t, 7.0, 1.0, 1, new)])
    rows = {r["location_id"]: r["temperature_c"] for r in staging.fact_rows(fact).collect()}
    assert rows == {"a": 2.0, "b": 7.0}


def landed_frame(spark, rows):
    """rows: (feed, day, file_name, city, hour, temperature, ingested_at)."""
    data = []
    for feed, day, name, city, hour, temp, ingested in rows:
        data.append((feed, day, name, city, hour, temp, 50.0, temp, 0.0, 1, 1000.0, 990.0, 10.0, 5.0, 90.0,
                     1.0, 2.0, ingested, "u"))
    return spark.createDataFrame(data, schemas.LANDED)


def test_newest_snapshot_replaces_and_drops_keys(spark):
    day = dt.date(2026, 3, 1)
    h0, h1 = dt.datetime(2026, 3, 1, 0), dt.datetime(2026, 3, 1, 1)
    t1 = dt.datetime(2026, 3, 2, 6, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 3, 3, 6, tzinfo=dt.timezone.utc)
    first = "ingested_at=2026-03-02T06-00-00Z_run=0b5e77d1.parquet"
    second = "ingested_at=2026-03-03T06-00-00Z_run=3c90aa42.parquet"
    rows = landed_frame(spark, [
        (1, day, first, "x", h0, 7.25, t1), (1, day, first, "x", h1, 12.0, t1),
        (1, day, second, "x", h0, 8.75, t2),
        (1, day, "ingested_at=2026-03-04T06-00-00Z_run=58d1f00e.parquet.tmp", "x", h0, 99.0, t2),
    ])
    from obsmart.sources.tables import committed

    got = raw.raw_rows(committed(rows)).collect()
    assert [(r["hour_ts_utc"], r["temperature_2m"]) for r in got] == [(h0, 8.75)]
    # per-key newest keeps the older hour that the newest snapshot lacks
    kept = {r["hour_ts_utc"]: r["temperature_2m"] for r in staging.newest_landed(committed(rows)).collect()}
    assert kept == {h0: 8.75, h1: 12.0}


def test_same_second_runs_break_on_run_id(spark):
    day = dt.date(2026, 3, 1)
    t = dt.datetime(2026, 3, 2, 6, tzinfo=dt.timezone.utc)
    a = "ingested_at=2026-03-02T06-00-00Z_run=0b5e77d1.parquet"
    b = "ingested_at=2026-03-02T06-00-00Z_run=3c90aa42.parquet"
    rows = landed_frame(spark, [(1, day, a, "x", dt.datetime(2026, 3, 1), 1.0, t), (1, day, b, "x", dt.datetime(2026, 3, 1), 2.0, t)])
    assert raw.newest_snapshots(rows).first()["file_name"] == b


def test_upsert_replaces_keys_keeps_rest_and_rejects_drift(spark):
    t = BASE
    target = fact_frame(spark, [("a", t, 1.0, 1.0, 1, None), ("b", t, 2.0, 1.0, 1, None), ("b", t, 2.5, 1.0, 1, None)])
    batch = fact_frame(spark, [("b", t, 3.0, 1.0, 1, None), ("c", t, 4.0, 1.0, 1, None)])
    out = sorted((r["location_id"], r["temperature_c"]) for r in upsert_by_key(target, batch, ["location_id", "hour_ts_utc"]).collect())
    assert out == [("a", 1.0), ("b", 3.0), ("c", 4.0)]
    with pytest.raises(SchemaDrift):
        upsert_by_key(target, batch.withColumn("weather_code", F.col("weather_code").cast("double")), ["location_id"])


def test_upsert_on_disk_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "fact")
    t = BASE
    pipeline.load_fact(spark, path, fact_frame(spark, [("a", t, 1.0, 1.0, 1, None), ("a", t + dt.timedelta(days=3), 5.0, 1.0, 1, None)]))
    batch = fact_frame(spark, [("a", t, 9.0, 1.0, 1, None)])
    once = sorted(tuple(r) for r in pipeline.upsert_fact(spark, path, batch).collect())
    twice = sorted(tuple(r) for r in pipeline.upsert_fact(spark, path, batch).collect())
    assert once == twice and len(once) == 2 and {r[4] for r in once} == {9.0, 5.0}


def test_calendar_iso_week_and_names(spark):
    row = marts.dim_date(spark, dt.date(2027, 1, 3), dt.date(2027, 1, 4)).first()
    assert (row["day_of_week"], row["week_of_year"], row["year"], row["day_name"], row["month_name"], row["is_weekend"]) == (
        7, 53, 2027, "Sunday", "January", True)
    assert marts.dim_date(spark, dt.date(2026, 2, 1), dt.date(2027, 1, 7)).count() == 340
    assert marts.dim_date(spark, dt.date(2026, 2, 2), dt.date(2026, 2, 1)).count() == 0


def test_compass_and_labels(spark):
    df = spark.createDataFrame([(11.24, 97), (11.25, 3), (348.75, None), (360.0, 45), (None, 2)], "d double, c int")
    got = df.select(compass_point(F.col("d")).alias("p"), weather_label(F.col("c")).alias("l"), condition_group(F.col("c")).alias("g")).collect()
    assert [r["p"] for r in got] == ["N", "NNE", "N", "N", ""]
    assert [r["l"] for r in got] == ["unknown code", "overcast", "", "fog", "partly cloudy"]
    assert [r["g"] for r in got] == ["storm", "cloud", "unknown", "fog", "sun-cloud"]


def test_reconcile_window_and_backfill_range():
    utc = dt.timezone.utc
    assert pipeline.reconcile_window(dt.datetime(2026, 8, 20, 6, tzinfo=utc)) == (dt.date(2026, 8, 12), dt.date(2026, 8, 19))
    assert pipeline.reconcile_window(dt.datetime(2026, 7, 3, 6, tzinfo=utc), first=dt.date(2026, 7, 1)) == (
        dt.date(2026, 7, 1), dt.date(2026, 7, 2))
    with pytest.raises(ValueError):
        pipeline.backfill_days(dt.date(2026, 3, 5), dt.date(2026, 3, 1))
    assert pipeline.backfill_days(dt.date(2026, 1, 30), dt.date(2026, 2, 2)) == [dt.date(2026, 2, 1), dt.date(2026, 2, 2)]


def test_plans_stay_in_the_jvm_and_baselines_need_no_join(spark, sf001):
    from obsmart.jobs import models

    for job in (models.staged_observations, models.anomalies, models.daily_rollup):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
    baseline = models.seasonal_baseline(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in baseline and "Window" in baseline
    # The measures of an hour share a row until their baselines are known.
    assert baseline.index("Expand") < baseline.index("Window")


def test_day_filter_reaches_the_scan(spark, sf001):
    from obsmart.jobs.inputs import Inputs

    staged = pipeline.stage_window(Inputs(spark, sf001).raw, Inputs(spark, sf001).locations, dt.date(2026, 4, 1), dt.date(2026, 4, 2))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = staged._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [part.split("]")[0] for part in plan.split("PushedFilters: [")[1:]]
    assert any("GreaterThanOrEqual(hour_ts_utc" in filters for filters in pushed)


def test_range_frame_equals_brute_force_on_series_with_gaps(spark):
    import random

    rng = random.Random(7)
    rows = []
    for loc in ("a", "b"):
        for day in range(60):
            if rng.random() < 0.35:
                continue  # gaps must not widen the window
            for hour in (0, 13):
                rows.append((loc, BASE.replace(hour=hour) + dt.timedelta(days=day), round(rng.uniform(-5, 25), 1), 1.0, 1, None))
    fact = fact_frame(spark, rows)
    got = {
        (r["location_id"], r["hour_ts_utc"]): (r["comparable_obs_count"], r["baseline_mean"], r["baseline_std"])
        for r in marts.seasonal_baseline(staging.fact_rows(fact)).where("variable = 'temperature_c'").collect()
    }
    for loc, t, v, *_ in rows:
        window = [w for l2, t2, w, *_ in rows if l2 == loc and t2.hour == t.hour and t - dt.timedelta(days=30) <= t2 < t]
        n, mean, std = got[(loc, t)]
        assert n == len(window)
        if window:
            m = sum(window) / len(window)
            assert mean == pytest.approx(m)
            if len(window) > 1:
                assert std == pytest.approx((sum((w - m) ** 2 for w in window) / (len(window) - 1)) ** 0.5)
            else:
                assert std is None
