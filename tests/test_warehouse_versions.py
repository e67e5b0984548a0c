"""A job that stops at any point leaves the warehouse as it was, and can simply run again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mensura import FLAGSHIP_INDICATOR, jobs
from mensura.operators.reshape import LONG_SCHEMA
from mensura.plans import warehouse as W
from mensura.sources.tables import read_star


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def _all(wh):
    return {key: _rows(rows) for key, rows in wh.star().items()}


class Stopped(Exception):
    pass


def _stop_at(monkeypatch, step, method):
    """Let the given call (1, 2, ...) of a Warehouse method stop the job before it does anything."""
    calls, original = [0], getattr(W.Warehouse, method)

    def stopping(self, *args):
        calls[0] += 1
        if calls[0] == step:
            raise Stopped
        return original(self, *args)

    monkeypatch.setattr(W.Warehouse, method, stopping)


def _long(spark, rows):
    return spark.createDataFrame(
        [(1, "a", i, 3, e, ind, "SCM", dt.date(2020, m, 1), v) for i, (e, ind, m, v) in enumerate(rows)], LONG_SCHEMA
    )


def test_a_stopped_merge_of_names_loses_nothing(spark, workdir, monkeypatch):
    long = _long(spark, [("Alfa  Net", "I", 1, 5.0), ("ALFA net ", "I", 2, 7.0), ("Beta", "i ", 1, 6.0)])
    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    W.reload_warehouse(wh, long)
    before = _all(wh)
    for method, step in (("write", 1), ("write", 2), ("write", 3), ("commit", 1)):
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            _stop_at(patched, step, method)
            W.merge_name_variants(wh)
        assert _all(wh) == before, (method, step)
    # After the step that counts, only the views are behind; the next job points them anew.
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        _stop_at(patched, 2, "_point_views")
        W.merge_name_variants(wh)
    after = _all(wh)
    assert after["entity"] == [(1, "Alfa Net"), (3, "Beta")] and len(after["fact"]) == len(before["fact"]) == 3
    W.merge_name_variants(wh)
    assert _all(wh) == after
    assert _rows(spark.table(wh.name("fact"))) == after["fact"]


def test_a_failed_task_leaves_the_facts(spark, small, workdir):
    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    wh.replace(read_star(spark, small))
    before = wh.star()["fact"].count()
    fail = F.udf(lambda v: 1 / 0, "double")
    with pytest.raises(Exception):
        wh.replace({"fact": wh.star()["fact"].withColumn("value", fail("value"))})
    assert wh.star()["fact"].count() == before > 0
    wh.replace({"fact": wh.star()["fact"].filter("value > 0")})
    assert 0 < wh.star()["fact"].count() < before


def test_another_session_finds_the_tables_in_their_folder(spark, small, workdir):
    root = os.path.join(workdir, "wh")
    first = W.Warehouse(spark, root)
    first.replace(read_star(spark, small))
    # A catalog that has never heard of the warehouse.
    other = W.Warehouse(spark.newSession(), root, database="elsewhere")
    other.create_tables()
    assert other.spark.table(other.name("fact")).count() == first.star()["fact"].count()
    assert W.publish_report_view(other, FLAGSHIP_INDICATOR).count() == jobs.change_report(spark, small).count()


def test_empty_tables_can_be_read(spark, workdir):
    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    wh.create_tables()
    assert {key: (t.count(), t.columns) for key, t in wh.star().items()} == {
        key: (0, spark.table(wh.name(key)).columns) for key in W.TABLES
    }
    wh.replace({"fact": wh.star()["fact"]})
    assert wh.star()["fact"].count() == 0
