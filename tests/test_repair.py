"""A repaired warehouse keeps its declared rules, and a stopped repair changes nothing."""

import glob
import os

import pytest

from mensura.operators import quality
from mensura.plans import repair
from mensura.plans import warehouse as W
from mensura.sources.tables import read_star


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_repair_keeps_the_rules_and_what_it_sets_aside(spark, small, workdir, monkeypatch):
    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    wh.replace(read_star(spark, small))
    before = {key: _rows(rows) for key, rows in wh.star().items()}
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        def stop(*_):
            raise InterruptedError

        patched.setattr(W.Warehouse, "commit", stop)
        repair.repair_warehouse(wh)
    assert {key: _rows(rows) for key, rows in wh.star().items()} == before

    judged = repair.repair_warehouse(wh)
    reasons = {r.reason: r["count"] for r in judged.groupBy("reason").count().collect()}
    assert judged.count() == len(before["fact"]) and {None, "unknown_member"} <= set(reasons)
    after = wh.star()
    assert after["fact"].count() == reasons[None]
    assert quality.check_foreign_keys(after).isEmpty()
    assert {r.rule for r in quality.check_constraints(after).collect()} <= {"null_key", "duplicate_fact"}
    aside = [spark.read.parquet(p).count() for p in glob.glob(os.path.join(wh.root, "quarantine", "facts-*"))]
    assert aside == [len(before["fact"]) - reasons[None]] * 2  # the stopped run had written its own copy

    kept = {key: _rows(rows) for key, rows in after.items()}
    assert repair.repair_warehouse(wh).filter("reason IS NOT NULL").isEmpty()
    assert {key: _rows(rows) for key, rows in wh.star().items()} == kept
