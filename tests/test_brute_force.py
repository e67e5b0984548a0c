"""Queries without reference SQL, checked against brute-force Python versions,
round trips or held-out accuracy on the small tables."""

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mensura import jobs
from mensura.sources import tables as T


@pytest.fixture(scope="module")
def long_rows(spark, small):
    return [r.asDict() for r in jobs.normalize_cells(spark, small).collect()]


def test_chain_index_is_running_product(spark, small):
    changes = defaultdict(list)
    for r in jobs.relative_change(spark, small).collect():
        if r.change is not None:
            changes[(r.entity, r.month)].append(float(r.change))
    got = {(r.entity, r.month): r["index"] for r in jobs.chain_index(spark, small).collect()}
    by_entity = defaultdict(list)
    for (e, m), v in changes.items():
        by_entity[e].append((m, sum(v) / len(v)))
    for e, rows in by_entity.items():
        idx = 100.0
        for m, a in sorted(rows):
            idx *= 1 + a
            assert math.isclose(got[(e, m)], idx, rel_tol=1e-9)
    assert len(got) == len(changes)


def test_calendar_gaps_brute_force(spark, small, long_rows):
    months = defaultdict(set)
    for r in long_rows:
        if r["value"] is not None:
            months[(r["entity"], r["indicator"], r["service"])].add(r["month"])
    want = set()
    for key, ms in months.items():
        ordered = sorted(ms)
        for a, b in zip(ordered, ordered[1:]):
            gap = (b.year - a.year) * 12 + b.month - a.month - 1
            y, m = a.year, a.month
            for _ in range(gap):
                m += 1
                if m > 12:
                    y, m = y + 1, 1
                want.add((*key, f"{y:04d}-{m:02d}", gap))
    got = {(r.entity, r.indicator, r.service, r.month.strftime("%Y-%m"), r.gap_length)
           for r in jobs.calendar_gaps(spark, small).collect()}
    assert got == want


def test_value_outliers_brute_force(spark, small, long_rows):
    def median(xs):
        xs = sorted(xs)
        n = len(xs)
        return xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2

    series = defaultdict(list)
    for r in long_rows:
        if r["value"] is not None:
            series[(r["entity"], r["indicator"], r["service"])].append(r)
    want = set()
    for rows in series.values():
        m = median([r["value"] for r in rows])
        mad = median([abs(r["value"] - m) for r in rows])
        for r in rows:
            if mad > 0 and abs(r["value"] - m) > 5 * 1.4826 * mad:
                want.add((r["path"], r["row_idx"], r["col_idx"]))
    got = {(r.path, r.row_idx, r.col_idx) for r in jobs.value_outliers(spark, small).collect()}
    assert got == want


def test_name_variants_brute_force(spark, small, long_rows):
    want = set()
    for dim in ("entity", "indicator"):
        texts = {r[dim] for r in long_rows if r[dim] is not None}
        keys = defaultdict(set)
        for t in texts:
            keys[" ".join(unicodedata.normalize("NFC", t).split()).casefold()].add(t)
        for k, ts in keys.items():
            if len(ts) > 1:
                want |= {(dim, t, k, len(ts)) for t in ts}
    got = {(r.dimension, r.variant, r.name_key, r.n_variants) for r in jobs.name_variants(spark, small).collect()}
    assert got == want


def test_profile_columns_brute_force(spark, small, long_rows):
    got = {r.column_name: r for r in jobs.profile_columns(spark, small).collect()}
    for col in ("entity", "indicator", "service"):
        counts = Counter(r[col] for r in long_rows if r[col] is not None)
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
        assert (got[col]["count"], got[col]["unique"], got[col]["top"], got[col]["freq"]) == (
            sum(counts.values()), len(counts), top[0], top[1])
    values = Counter(repr(r["value"]) for r in long_rows if r["value"] is not None)
    assert got["value"]["unique"] == len(values)


def test_fact_diff_brute_force(spark, small, long_rows):
    old = defaultdict(Counter)
    for r in jobs.star_join(spark, small).collect():
        if r.value is not None:
            old[(r.entity, r.indicator, r.service, r.month)][r.value] += 1
    new = defaultdict(Counter)
    for r in long_rows:
        if r["value"] is not None:
            new[(r["entity"], r["indicator"], r["service"], r["month"])][r["value"]] += 1
    want = {k for k in set(old) | set(new) if old.get(k, Counter()) != new.get(k, Counter())}
    got = {(r.entity, r.indicator, r.service, r.month) for r in jobs.fact_diff(spark, small).collect()}
    assert got == want


def _rank_ok(values, v, q):
    xs = sorted(values)
    n = len(xs)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(xs) if x == v]
    return any(abs(k - target) <= slack for k in ranks)


def test_approx_quantiles_rank_window(spark, small):
    latest = defaultdict(list)
    for r in jobs.feed_latest_values(spark, small).collect():
        latest[(r.indicator, r.service, r.month)].append(r.value)
    for r in jobs.approx_value_quantiles(spark, small).collect():
        vals = latest[(r.indicator, r.service, r.month)]
        assert r.n == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, q)


def test_approx_median_rank_window(spark, small):
    per_month = defaultdict(list)
    for r in jobs.relative_change(spark, small).collect():
        if r.change is not None:
            per_month[r.month].append(float(r.change))
    for r in jobs.approx_change_median(spark, small).collect():
        assert r.n == len(per_month[r.month])
        assert _rank_ok(per_month[r.month], r.median_change, 0.5)


def test_imputation_keeps_known_values_and_fills_gaps(spark, small, long_rows):
    out = jobs.missing_value_imputation(spark, small).collect()
    gaps = {(r.entity, r.indicator, r.service, r.month) for r in jobs.calendar_gaps(spark, small).collect()}
    imputed = {(r.entity, r.indicator, r.service, r.month) for r in out if r.imputed}
    assert imputed == gaps
    known = defaultdict(list)
    for r in long_rows:
        if r["value"] is not None:
            known[(r["entity"], r["indicator"], r["service"], r["month"])].append(r["value"])
    kept = {(r.entity, r.indicator, r.service, r.month): r.value for r in out if not r.imputed}
    assert set(kept) == set(known)
    for k, v in kept.items():
        assert math.isclose(v, sum(known[k]) / len(known[k]), rel_tol=1e-12)


def test_revision_model_beats_base_rate_on_held_out(spark, data_root):
    import os

    scored = jobs.revision_risk_model(spark, os.path.join(data_root, "sf0.01"))
    held = scored.filter("holdout").select("revision_risk", F.col("revised").cast("int").alias("y")).collect()
    pos = [r.revision_risk for r in held if r.y == 1]
    neg = [r.revision_risk for r in held if r.y == 0]
    assert pos and neg
    # Area under the ROC curve by pair counting on a sample of pairs.
    pairs = [(p, n) for p in pos[:300] for n in neg[:300]]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
    assert auc > 0.55


def test_forecast_covers_every_entity(spark, small):
    out = jobs.forecast_next_month(spark, small).collect()
    entities = {r.entity for r in jobs.lag_previous(spark, small).collect()}
    assert {r.entity for r in out} == entities
    assert all(math.isfinite(r.forecast) for r in out)


def test_dimension_drift_brute_force(spark, small, long_rows):
    star = T.read_star(spark, small)
    want = set()
    for dim in ("entity", "indicator", "service"):
        batch = {r[dim] for r in long_rows if r[dim] is not None}
        wh = defaultdict(list)
        for row in star[dim].collect():
            if row[dim] is not None:
                wh[row[dim]].append(row[f"{dim}_id"])
        want |= {(dim, m, "new", None) for m in batch - set(wh)}
        want |= {(dim, m, "absent", min(ids)) for m, ids in wh.items() if m not in batch}
    got = {(r.dimension, r.member, r.status, r.member_id) for r in jobs.dimension_drift(spark, small).collect()}
    assert got == want


def test_surrogate_keys_append_after_max(spark, small, long_rows):
    existing = {r.entity_id: r.entity for r in T.read_table(spark, small, T.WH_ENTITY).collect()}
    first = {}
    for r in sorted(long_rows, key=lambda r: (r["file_ord"], r["col_idx"], r["row_idx"])):
        first.setdefault(r["entity"], len(first))
    new = [e for e in sorted(first, key=first.get) if e not in set(existing.values())]
    top = max(existing)
    want = {**{i: (e, False) for i, e in existing.items()}, **{top + k + 1: (e, True) for k, e in enumerate(new)}}
    got = {r.entity_id: (r.entity, r.is_new) for r in jobs.surrogate_keys(spark, small).collect()}
    assert got == want


def test_replay_loads_brute_force(spark, small, long_rows):
    listing = {}
    for r in sorted(T.read_table(spark, small, T.FILE_MANIFEST).collect(), key=lambda r: r.file_ord):
        listing.setdefault(r.path, r.listed_at.date())
    existing = {r.entity_id: r.entity for r in T.read_table(spark, small, T.WH_ENTITY).collect()}
    known = set(existing.values())
    next_id = max(existing) + 1
    want = {i: (e, None) for i, e in existing.items()}
    by_batch = defaultdict(list)
    for r in long_rows:
        by_batch[listing[r["path"]]].append(r)
    for day in sorted(by_batch):
        rows = sorted(by_batch[day], key=lambda r: (r["file_ord"], r["col_idx"], r["row_idx"]))
        for r in rows:
            if r["entity"] is not None and r["entity"] not in known:
                known.add(r["entity"])
                want[next_id] = (r["entity"], day)
                next_id += 1
    got = {r.entity_id: (r.entity, r.batch_date) for r in jobs.replay_loads(spark, small).collect()}
    assert got == want
