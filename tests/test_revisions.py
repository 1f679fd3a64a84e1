"""Marts revised by day equal a whole build, and a change cut short leaves the old tables."""

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from obsmart import schemas
from obsmart.jobs.inputs import Inputs
from obsmart.jobs.pipeline import UPSERT_FROM, UPSERT_TO
from obsmart.operators import day_sets
from obsmart.plans import pipeline, revisions
from obsmart.session import fresh_dir, materialize


def digest(rows):
    """Rows without their order; doubles to nine digits, since sums depend on it."""
    columns = [F.format_string("%.9g", c) if t == "double" else F.col(c) for c, t in rows.dtypes]
    return rows.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()


def tables(spark, root):
    schemas_of = {revisions.FACT: schemas.FACT, revisions.ANOMALIES: schemas.ANOMALIES, revisions.SUMMARY: revisions.SUMMARY_SCHEMA}
    return {name: digest(day_sets.read_days(spark, root, name, schema)) for name, schema in schemas_of.items()}


def test_revised_marts_equal_a_whole_build(spark, monkeypatch):
    inputs = Inputs(spark, data_dir("sf0.01"))
    dims, root = (inputs.dim_location, inputs.dim_date), fresh_dir(spark, "revised")
    batch = materialize(pipeline.stage_window(inputs.raw, inputs.locations, UPSERT_FROM, UPSERT_TO), spark)
    revisions.build(spark, root, inputs.fact, *dims)
    before = tables(spark, root)

    publish = day_sets.publish
    monkeypatch.setattr(day_sets, "publish", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        revisions.revise(spark, root, batch, *dims)
    assert tables(spark, root) == before
    monkeypatch.setattr(day_sets, "publish", publish)

    assert revisions.revise(spark, root, batch, *dims).count() > 0
    whole = fresh_dir(spark, "whole")
    revisions.build(spark, whole, day_sets.read_days(spark, root, revisions.FACT, schemas.FACT), *dims)
    after = tables(spark, root)
    assert after == tables(spark, whole) != before
    assert revisions.revise(spark, root, batch, *dims).count() == 0
    assert tables(spark, root) == after
    with pytest.raises(day_sets.ChangedMeanwhile):
        day_sets.replace_days(spark, root, {}, after=1)


def test_a_build_scores_the_hours_once(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    for table in revisions._all_marts(inputs.fact, inputs.dim_location, inputs.dim_date):
        assert "Window" not in table._jdf.queryExecution().executedPlan().toString()
