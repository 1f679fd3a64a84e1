"""Readers: the location list file, the dated snapshot layout and SQL views."""

import datetime as dt

import pytest

from obsmart import schemas
from obsmart.jobs.inputs import Inputs
from obsmart.plans import raw
from obsmart.sources import landing, tables


def test_location_list_csv_keeps_order_and_text(spark, tmp_path):
    # Made-up locations for the test, with accents and an edge space.
    path = tmp_path / "cities.csv"
    path.write_text(
        "city_id,city_name,country,latitude,longitude,timezone,climate_zone\n"
        "ostvik,Østvik ,Norrland,61.25,9.5,Europe/Oslo,boreal\n"
        "puerto-nandu,Puerto Ñandú,Pampa,-38.125,-61.75,America/Argentina/Buenos_Aires,\n"
        "kalapur,Kalapur,Deccan,17.5,76.25,Asia/Kolkata,dry\n",
        encoding="utf-8",
    )
    rows = tables.read_location_list(spark, str(path)).orderBy("position").collect()
    assert [r["city_id"] for r in rows] == ["ostvik", "puerto-nandu", "kalapur"]
    assert rows[0]["city_name"] == "Østvik " and rows[1]["climate_zone"] is None
    assert isinstance(rows[2]["latitude"], float)


def test_empty_location_list_is_refused(spark, tmp_path):
    folder = tmp_path / "tables"
    spark.createDataFrame([], schemas.LOCATIONS).coalesce(1).write.parquet(str(folder / "weather_locations.parquet"))
    with pytest.raises(tables.EmptyLocationList):
        tables.load_locations(spark, str(folder))


def test_dated_layout_is_read_and_tmp_files_are_ignored(spark, tmp_path):
    root = tmp_path / "landing"
    day = dt.date(2026, 5, 3)
    cols = [f for f in schemas.LANDED.fields if f.name in landing.DATED_COLUMNS]
    from pyspark.sql import types as T

    def snapshot(temp, ingested):
        row = {c.name: None for c in cols}
        row.update(partition_date=day, city_id="ostvik", hour_ts_utc=dt.datetime(2026, 5, 3, 21),
                   temperature_2m=temp, ingested_at_utc=ingested, source_url="u", latitude=61.3, longitude=9.5)
        return spark.createDataFrame([tuple(row[c.name] for c in cols)], T.StructType(cols)).toArrow()

    folder = root / "year=2026" / "month=05" / "day=03"
    folder.mkdir(parents=True)
    t1 = dt.datetime(2026, 5, 4, 2, 30, 0, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 5, 6, 2, 30, 0, tzinfo=dt.timezone.utc)
    import pyarrow.parquet as pq

    pq.write_table(snapshot(4.5, t1), folder / "ingested_at=2026-05-04T02-30-00Z_run=71d0c3e8.parquet")
    pq.write_table(snapshot(3.25, t2), folder / "ingested_at=2026-05-06T02-30-00Z_run=0b5e77d1.parquet")
    pq.write_table(snapshot(99.9, t2), folder / "ingested_at=2026-05-07T02-30-00Z_run=3c90aa42.parquet.tmp")
    rows = landing.read_dated_snapshots(spark, str(root))
    assert rows.columns == schemas.LANDED_COLUMNS
    assert rows.count() == 2
    newest = raw.raw_rows(tables.committed(rows)).collect()
    assert [(r["file_name"], r["temperature_2m"], r["partition_date"]) for r in newest] == [
        ("ingested_at=2026-05-06T02-30-00Z_run=0b5e77d1.parquet", 3.25, day)]


def test_views_answer_sql(spark, sf001):
    names = Inputs(spark, sf001).register_views()
    assert "daily_weather_summary" in names
    n = spark.sql("SELECT count(*) AS n FROM daily_weather_summary s JOIN dim_location l USING (location_id)").first()["n"]
    assert n == spark.table("daily_weather_summary").count()


def test_a_large_day_is_written_by_several_tasks(spark, monkeypatch):
    from obsmart.operators import merge
    from obsmart.session import fresh_dir

    monkeypatch.setattr(merge, "TASK_INPUT", "16k")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, path = spark.conf.get(setting), fresh_dir(spark, "days")
    rows = spark.range(0, 40000, 1, 8).selectExpr("id", "DATE '2026-05-09' AS day")
    merge.replace_partitions(rows, path, "day")
    written = spark.read.parquet(path)
    assert written.count() == 40000 and len(written.inputFiles()) > 2
    assert spark.conf.get(setting) == before
