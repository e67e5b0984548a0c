"""Readings without a month, and values that repeat many times, in every report."""

import datetime as dt
import os

from mensura import FLAGSHIP_INDICATOR
from mensura.operators import report
from mensura.plans import warehouse as W


def _star(spark, facts):
    """Facts of (entity id, month id, value) for one indicator and service; month 9 has no date."""
    months = [(m, dt.date(2020, m, 1), 2020, m) for m in (1, 2, 3)] + [(9, None, None, None)]
    return {
        "entity": spark.createDataFrame([(1, "A"), (2, "B")], "entity_id bigint, entity string"),
        "indicator": spark.createDataFrame([(1, FLAGSHIP_INDICATOR)], "indicator_id bigint, indicator string"),
        "service": spark.createDataFrame([(1, "SCM")], "service_id bigint, service string"),
        "month": spark.createDataFrame(months, "month_id bigint, month date, year int, month_num int"),
        "fact": spark.createDataFrame(
            [(e, 1, 1, m, v) for e, m, v in facts],
            "entity_id bigint, indicator_id bigint, service_id bigint, month_id bigint, value double",
        ),
    }


def _plain_changes(facts):
    """(month, entity, change) row by row."""
    out = []
    for entity in (1, 2):
        series = sorted((m, v is None, v or 0.0) for e, m, v in facts if e == entity)
        for (_, null, before), (m, missing, now) in zip(series, series[1:]):
            if not null:
                out.append((m, entity, None if missing or not before else round((now - before) / before, 4)))
    return out


def test_every_report_shows_a_null_month_and_counts_every_copy(spark, workdir):
    facts = [(1, 1, 50.0), *[(1, 2, 60.0)] * 7, (1, 2, 75.0), (1, 9, 60.0), (2, 1, 40.0), (2, 3, 20.0), (2, 9, 30.0),
             *[(2, 9, 30.0)] * 3, (1, 3, None), (1, 3, None), (2, 3, 0.0), (2, 3, 0.0)]
    star = _star(spark, facts)
    changes = _plain_changes(facts)
    month = {1: dt.date(2020, 1, 1), 2: dt.date(2020, 2, 1), 3: dt.date(2020, 3, 1), 9: None}
    got = [(r.month, "AB".index(r.entity) + 1, None if r.change is None else float(r.change)) for r in report.relative_change(star).collect()]
    assert sorted(got, key=repr) == sorted(((month[m], e, c) for m, e, c in changes), key=repr)
    assert report.lag_previous(star).count() == len(facts)

    shown = {month[m] for m, _, _ in changes}
    assert None in shown
    means = {r.month: (r.n_rows, r.n_changes) for r in report.monthly_mean(star).collect()}
    assert means == {
        month[k]: (sum(m == k for m, _, _ in changes), sum(m == k and c is not None for m, _, c in changes))
        for k in {m for m, _, _ in changes}
    }
    assert {r.month for r in report.monthly_summary(star).collect()} == shown
    assert {(r.month, r.entity) for r in report.change_report_long(star).collect()} == {(m, "AB"[e - 1]) for m, e, _ in got}
    wide = [tuple(r) for r in report.change_report(star).collect()]
    assert {r[0] for r in wide} == shown and len(wide) == len(shown)

    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    wh.replace(star)
    assert [tuple(r) for r in W.publish_report_view(wh).collect()] == wide


def test_a_repeated_value_travels_as_one_row(spark):
    star = _star(spark, [(1, 1, 50.0), (1, 2, 60.0)])
    many = spark.range(300_000).selectExpr("1L entity_id", "1L indicator_id", "1L service_id", "2L month_id", "60D value")
    star["fact"] = star["fact"].unionByName(many)
    rows = report.previous_values(report.indicator_rows(star, FLAGSHIP_INDICATOR), ["entity"])
    assert sorted((r.x, r.previous, r.copies) for r in rows.filter("previous IS NOT NULL").collect()) == [
        (0.6, 0.5, 1), (0.6, 0.6, 300_000)
    ]
    means = {r.month: (r.n_rows, float(r.mean_change)) for r in report.monthly_mean(star).collect()}
    assert means == {dt.date(2020, 2, 1): (300_001, 0.0)}
