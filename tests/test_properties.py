"""Properties of the reshape and load that hold for any input layout."""

import os

from mensura.operators import reshape
from mensura.plans import warehouse as W
from mensura.sources import tables as T


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_copies_and_partitioning_do_not_change_the_long_table(spark, small):
    cells = T.read_table(spark, small, T.SHEET_CELLS)
    manifest = T.read_table(spark, small, T.FILE_MANIFEST)
    base = _rows(reshape.normalize_cells(cells, manifest))
    copied = cells.unionByName(cells.sample(fraction=0.3, seed=7)).repartition(7)
    assert _rows(reshape.normalize_cells(copied, manifest)) == base
    assert _rows(reshape.normalize_cells(cells.repartition(3, "row_idx"), manifest.repartition(2))) == base


def test_loading_twice_changes_nothing(spark, small, workdir):
    long = reshape.normalize_cells(T.read_table(spark, small, T.SHEET_CELLS), T.read_table(spark, small, T.FILE_MANIFEST))
    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    W.load_warehouse(wh, long)
    first = {k: _rows(v) for k, v in wh.star().items()}
    W.reload_warehouse(wh, long)
    assert {k: _rows(v) for k, v in wh.star().items()} == first


def test_incremental_refresh_twice_changes_nothing(spark, small, workdir):
    wh = W.Warehouse(spark, os.path.join(workdir, "wh"))
    wh.replace(T.read_star(spark, small))
    norm = reshape.normalize(T.read_table(spark, small, T.SHEET_CELLS), T.read_table(spark, small, T.FILE_MANIFEST))
    first_report = _rows(W.incremental_refresh(wh, norm))
    first = {k: _rows(v) for k, v in wh.star().items()}
    second_report = _rows(W.incremental_refresh(wh, norm))
    assert {k: _rows(v) for k, v in wh.star().items()} == first
    assert second_report == first_report
