import datetime as dt
import io
import os
import tracemalloc
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from mensura.operators import report
from mensura.plans import warehouse as W
from mensura.plans import workbooks
from mensura.sources import ods
from mensura.streaming import landing
from tests import workbook as X


def _inputs(spark):
    landed = spark.createDataFrame(X.landed_rows(), X.LANDED_SCHEMA)
    manifest = spark.createDataFrame(X.manifest_rows(), X.MANIFEST_SCHEMA)
    return landed, manifest


def test_payload_kinds(spark):
    landed, _ = _inputs(spark)
    kinds = dict(ods.payload_screen(landed).select("path", "kind").collect())
    assert kinds == {X.GOOD: "ods", X.HTML: "html", X.TRUNCATED: "damaged", X.BROKEN_XML: "ods"}


def test_decode_expands_repeats_and_skips_covered_cells(spark):
    landed, _ = _inputs(spark)
    cells = ods.ods_scan(landed.filter(F.col("path") == X.GOOD))
    rows = {(r.sheet_idx, r.row_idx, r.col_idx): r for r in cells.collect()}
    assert rows[(0, 9, 5)].number == 66.0 and rows[(0, 9, 6)].number == 66.0
    assert rows[(0, 9, 1)].text == "ALFA"
    assert rows[(0, 10, 1)].text == "BETA S.A."
    assert rows[(0, 8, 4)].cell_type == "date"
    assert (0, 14, 2) not in rows and rows[(0, 14, 1)].text == "Fonte: teste"
    assert max(r for s, r, c in rows if s == 0) == 14
    assert rows[(1, 0, 0)].text == "nota 1"


def test_ingest_quarantines_bad_files_and_normalizes(spark, workdir):
    landed, manifest = _inputs(spark)
    out = workbooks.ingest_workbooks(spark, landed, manifest, workdir)
    quarantine = dict(out.quarantine.select("path", "reason").collect())
    assert quarantine == {X.HTML: "html", X.TRUNCATED: "damaged", X.BROKEN_XML: "unreadable", X.MISSING: "missing"}
    missing = ods.scan_quarantine(manifest, landed, spark.createDataFrame([], ods.CELL_SCHEMA))
    assert dict(missing.select("path", "reason").collect())[X.MISSING] == "missing"
    long = out.long
    assert long.count() == 20
    assert long.filter(F.col("value").isNotNull()).count() == 13
    assert long.select("entity").distinct().count() == 5
    rejects = {r.reason: r.n for r in out.rejects.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert rejects == {"missing_value": 7}


def test_report_on_loaded_workbook(spark, workdir):
    landed, manifest = _inputs(spark)
    out = workbooks.ingest_workbooks(spark, landed, manifest, workdir + "/ingest")
    wh = W.Warehouse(spark, workdir + "/wh")
    facts, _ = W.load_warehouse(wh, out.long)
    assert facts.count() == 13
    wide = report.change_report(wh.star(), X.FLAGSHIP)
    assert wide.columns == ["month", "change_pct", "mean_change", "ALFA", "BETA S.A.", "D'GAMA", "DELTA"]
    got = [tuple(r) for r in wide.collect()]
    d = Decimal
    assert [str(r[0]) for r in got] == ["2019-02-01", "2019-03-01", "2019-04-01"]
    assert got[0][1:] == (d("-5.0000"), d("-0.0500"), d("0.1500"), d("-0.1500"), None, None)
    assert got[1][1:] == (d("12.5000"), d("0.1250"), d("-0.3750"), None, d("0.3750"), None)
    assert got[2][1:] == (d("19.4433"), d("0.1944"), d("-0.1944"), d("1.0556"), d("-0.8611"), None)
    view = W.publish_report_view(wh, X.FLAGSHIP)
    assert sorted(map(tuple, view.collect())) == sorted(got)
    assert W.view_comment(wh)


def test_reload_keeps_ids_and_appends_new_members(spark, workdir):
    landed, manifest = _inputs(spark)
    out = workbooks.ingest_workbooks(spark, landed, manifest, workdir + "/ingest")
    wh = W.Warehouse(spark, workdir + "/wh")
    W.load_warehouse(wh, out.long)
    before = sorted(map(tuple, wh.star()["entity"].collect()))
    extra = out.long.limit(1).withColumn("entity", F.lit("AAA")).withColumn("row_idx", F.lit(99))
    W.reload_warehouse(wh, out.long.unionByName(extra))
    W.reload_warehouse(wh, out.long.unionByName(extra))
    after = sorted(map(tuple, wh.star()["entity"].collect()))
    assert after == sorted(before + [(6, "AAA")])
    assert wh.star()["fact"].count() == 14


def test_empty_batch_is_refused(spark, workdir):
    from mensura.operators.reshape import LONG_SCHEMA
    import pytest

    wh = W.Warehouse(spark, workdir + "/wh")
    with pytest.raises(W.EmptyBatchError):
        W.load_warehouse(wh, spark.createDataFrame([], LONG_SCHEMA))


def test_a_workbook_that_lands_again_replaces_its_rows(spark, workdir):
    folder, out, ckpt = (os.path.join(workdir, n) for n in ("landing", "out", "checkpoint"))
    good = next(r for r in X.landed_rows() if r[0] == X.GOOD)
    manifest = spark.createDataFrame(X.manifest_rows(), X.MANIFEST_SCHEMA)
    changed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good[3])) as old, zipfile.ZipFile(changed, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name).replace(b'value="66', b'value="77'))
    later = (good[0], good[1] + dt.timedelta(days=1), len(changed.getvalue()), changed.getvalue())

    def land(row):
        frame = spark.createDataFrame([row], X.LANDED_SCHEMA)
        frame.withColumn("modification_time", F.col("modification_time").cast("timestamp_ntz")).write.mode("append").parquet(folder)
        return landing.stream_workbooks(spark, landing.read_landed_stream(spark, folder), manifest, out, ckpt).collect()

    first, second = land(good), land(later)
    keys = {(r.path, r.row_idx, r.col_idx) for r in second}
    assert len(first) == len(second) == len(keys) == 20
    assert any(r.value == 66 for r in first) and not any(r.value == 66 for r in second)
    assert any(r.value == 77 for r in second)


def test_a_large_sheet_is_decoded_like_a_small_one():
    content = next(r[3] for r in X.landed_rows() if r[0] == X.GOOD)
    whole, reason = ods.read_workbook(content)
    # With nothing held from the first pass, the file is parsed again.
    again, _ = ods.read_workbook(content, most_held=0)
    whole = list(whole)
    assert reason is None and whole and list(again) == whole


def test_repeats_are_not_held_in_memory():
    names = 'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0" xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0"'
    cell = '<table:table-cell table:number-columns-repeated="1000" office:value-type="float" office:value="1"/>'
    row = f'<table:table-row table:number-rows-repeated="300">{cell}</table:table-row>'
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("content.xml", f'<x {names}><table:table table:name="a">{row}</table:table></x>')
    tracemalloc.start()
    cells, _ = ods.read_workbook(packed.getvalue())
    assert sum(1 for _ in cells) == 300_000
    assert tracemalloc.get_traced_memory()[1] < 20_000_000
    tracemalloc.stop()
