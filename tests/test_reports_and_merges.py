"""Lineage and history of the report, coverage, copies, merged names, and merges that touch little."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mensura import FLAGSHIP_INDICATOR, jobs
from mensura.operators import quality, report
from mensura.operators.reshape import LONG_SCHEMA
from mensura.plans import warehouse as W
from mensura.plans import workbooks
from mensura.sources import ods
from mensura.sources import tables as T
from tests import workbook as X


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_lineage_names_the_cells_behind_the_report(spark, small, workdir):
    long = jobs.normalize_cells(spark, small)
    lineage = report.report_lineage(long).collect()
    rows = [r for r in long.collect() if r.indicator == FLAGSHIP_INDICATOR and r.value is not None]
    rows.sort(key=lambda r: (r.entity.encode(), r.month, r.service, r.value, r.file_ord, r.row_idx, r.col_idx))
    want = {
        (b.path, b.row_idx, b.col_idx): (a.path, a.row_idx, a.col_idx, a.month, a.value)
        for a, b in zip(rows, rows[1:]) if a.entity == b.entity
    }
    got = {
        (r.path, r.row_idx, r.col_idx):
        (r.previous_path, r.previous_row_idx, r.previous_col_idx, r.previous_month, r.previous_value)
        for r in lineage
    }
    assert got == want and len(lineage) == len(want) > 50
    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    W.load_warehouse(wh, long)
    published = {(r.month, r.entity): r.deviation for r in report.change_report_long(wh.star()).collect()}
    deviations = {}
    for r in lineage:
        deviations.setdefault((r.month, r.entity), []).extend([] if r.deviation is None else [r.deviation])
    assert deviations.keys() == published.keys()
    for key, values in deviations.items():
        assert (published[key] is None) == (not values)
        assert not values or abs(sum(values) / len(values) - published[key]) <= 5.1e-5


def _long(spark, rows):
    """Rows of (file_ord, path, row, entity, month number, value) as a long table."""
    return spark.createDataFrame(
        [(o, p, r, 3, e, "I", "SCM", dt.date(2020, m, 1), v) for o, p, r, e, m, v in rows], LONG_SCHEMA
    )


LISTING = "path string, file_ord bigint, service string, year int, listings bigint"


def test_coverage_has_a_row_for_every_state_service_and_year(spark):
    listing = spark.createDataFrame([
        ("/in_ZZ_/SCM_SP_1.ods", 1, "SCM", 2019, 1), ("/in/SCM_SP_2.ods", 2, "SCM", 2019, 1),
        ("/in/SMP_RJ_1.ods", 3, "SMP", 2020, 1), ("/in/SMP_total.ods", 4, "SMP", 2020, 2),
    ], LISTING)
    bad = spark.createDataFrame(
        [("/in/SCM_SP_2.ods", 2, "missing"), ("/in/SMP_total.ods", 4, "html")], "path string, file_ord bigint, reason string"
    )
    first = "/in_ZZ_/SCM_SP_1.ods"
    long = _long(spark, [(1, first, 1, "A", 1, 5.0), (1, first, 2, "B", 1, 6.0), (1, first, 3, "B", 2, 6.0), (1, first, 4, "B", 3, None)])
    assert _rows(quality.coverage_by_state(listing, bad, long)) == sorted([
        ("SP", "SCM", 2019, 2, 1, 0, 2, 3), ("RJ", "SCM", 2019, 0, 0, 0, 0, 0), (None, "SCM", 2019, 0, 0, 0, 0, 0),
        ("SP", "SMP", 2020, 0, 0, 0, 0, 0), ("RJ", "SMP", 2020, 1, 0, 0, 0, 0), (None, "SMP", 2020, 1, 0, 1, 0, 0),
    ], key=repr)


def test_copies_of_a_workbook_are_found_in_any_order_of_rows(spark):
    listing = spark.createDataFrame([(p, i + 1, "SCM", 2019, 1) for i, p in enumerate("abcd")], LISTING)
    long = _long(spark, [
        (1, "a", 1, "A", 1, 5.0), (1, "a", 2, "B", 1, 6.0), (1, "a", 3, "B", 1, None),
        (2, "b", 1, "A", 1, 5.0), (2, "b", 2, "A", 1, 5.0),
        (3, "c", 7, "B", 1, 6.0), (3, "c", 9, "A", 1, 5.0),
        (4, "d", 1, "A", 1, 6.0), (4, "d", 2, "B", 1, 5.0),
    ])
    assert _rows(quality.duplicate_workbooks(listing, long)) == [("a", 1, "SCM", 2019, "a", 2, 2), ("c", 3, "SCM", 2019, "a", 2, 2)]


def test_spellings_end_under_one_id_and_stay_there(spark, workdir):
    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    long = _long(spark, [(1, "a", 1, "Alfa  Net", 1, 5.0), (1, "a", 2, "Beta", 1, 6.0), (1, "a", 3, "ALFA net ", 2, 7.0)])
    results = []
    for _ in range(2):
        W.reload_warehouse(wh, long)
        merged = W.merge_name_variants(wh)
        results.append((_rows(merged), _rows(wh.star()["entity"]), _rows(wh.star()["fact"])))
    assert results[0] == results[1]
    assert results[0][1] == [(1, "Alfa Net"), (2, "Beta")]
    assert sorted((r[0], r[1], r[6]) for r in results[0][0]) == [(1, "Alfa Net", 5.0), (1, "Alfa Net", 7.0), (2, "Beta", 6.0)]


def _message(i, indicator, value):
    # Made-up readings of one entity.
    return (i, dt.datetime(2020, 3, i), "x", "A", indicator, "SCM", "2020-01", value)


def test_a_load_is_audited_with_its_facts(spark, workdir):
    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    long = _long(spark, [(1, "a", 1, "A", 1, 5.0), (1, "a", 2, "A", 1, 6.0)])
    facts, audited = W.load_warehouse(wh, long)
    assert facts.count() == 2
    assert _rows(audited) == [("wh_fact", "duplicate_fact", "1/1/1/1", 2)]


def test_looks_into_landed_workbooks(spark):
    landed = spark.createDataFrame(X.landed_rows(), X.LANDED_SCHEMA)
    manifest = spark.createDataFrame(X.manifest_rows(), X.MANIFEST_SCHEMA)
    none = spark.createDataFrame([], ods.CELL_SCHEMA)
    present = {r.path: r.present for r in workbooks.source_manifest(manifest, landed, none).collect()}
    assert present == {X.GOOD: True, X.HTML: True, X.TRUNCATED: True, X.BROKEN_XML: True, X.MISSING: False}
    preview = workbooks.preview_workbooks(landed, manifest, n=2).collect()
    assert {(r.rank, r.row_idx, r.text) for r in preview if r.col_idx == 1} == {(1, 9, "ALFA"), (2, 10, "BETA S.A.")}
    typed = {(r.row_idx, r.col_idx): r for r in workbooks.ods_scan_typed(landed).collect()}
    assert typed[9, 8].inferred_type == "double" and typed[9, 8].value_double == 300
    assert typed[11, 5].inferred_type == "string" and typed[11, 5].value_string == "30"
    long, quarantine = workbooks.delivered(landed, manifest, none)
    assert long.count() == 20
    summary = quality.reject_summary(none.select("path", F.lit("x").alias("reason")), quarantine)
    assert _rows(summary) == [("files", k, 1, 1) for k in ("damaged", "html", "missing", "unreadable")]


def test_first_and_last_rows_in_load_order(spark):
    long = _long(spark, [(o, "p", r, f"{o}{r}", 1, 1.0) for o in (2, 1) for r in (3, 1, 2)])
    assert [(r["rank"], r.entity) for r in quality.head_rows(long, 2).orderBy("rank").collect()] == [(1, "11"), (2, "12")]
    assert [(r["rank"], r.entity) for r in quality.tail_rows(long, 2).orderBy("rank").collect()] == [(1, "22"), (2, "23")]


def test_refreshes_return_the_report_of_the_loaded_sheets(spark, small):
    long = jobs.normalize_cells(spark, small)
    changes = report.report_lineage(long).select("month", "entity").distinct()
    refreshed = jobs.full_refresh(spark, small)
    assert _rows(refreshed.select("month", "entity")) == _rows(changes)
