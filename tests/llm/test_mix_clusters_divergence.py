"""Training mix, clusters and source comparison, each against a plain computation of the same result."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mensura.llm import clusters, curriculum, divergence

DOCS = "doc_id bigint, source string, lang string, text string, target string, n int, block string, size string"


def _docs(spark, rows):
    """Rows of (doc_id, source, lang, text) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1, "y", "z") for r in rows], DOCS)


# --- mix ---------------------------------------------------------------------

def _filled(sizes, weights, share, most):
    """Targets by sharing out again and again what is above a source's limit."""
    limits = [most * s for s in sizes]
    full = set()
    while True:
        rest = share * sum(sizes) - sum(limits[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [limits[i] if i in full else rest * w / open_weight for i, w in enumerate(weights)]
        above = {i for i, t in enumerate(targets) if t > limits[i]}
        if not above:
            return targets
        full |= above


def test_every_source_gives_its_target(spark):
    rows, n = [], 0
    for source, count in ((None, 5), ("a", 30), ("b", 4), ("c", 200), ("d", 1), ("é", 40)):
        for _ in range(count):
            rows.append((n, source, "en", " ".join(["w"] * (n * 7 % 23)) if n % 11 else None))
            n += 1
    rows += [rows[40]] * 3 + [(None, "c", "en", "a b \t\vc d"), (n, "none", "en", "")]
    out = curriculum.mix(_docs(spark, rows)).collect()
    assert len(out) == len(rows)
    sizes = defaultdict(int)
    for _, source, _, text in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = dict(zip(order, _filled([sizes[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))], 1.5, 2)))
    source_of = {r[0]: r[1] for r in rows}
    taken = Counter()
    for r in out:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and math.isclose(r.target, want[source])
        assert 0 <= r.taken <= 2 * r.size and len(r.positions) <= 2
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in order)
    first = [r.positions[0] for r in out if r.positions]
    assert first == sorted(first) and all(not r.positions for r in out[len(first):])
    assert sorted(curriculum.mix(_docs(spark, rows[::-1])).collect(), key=repr) == sorted(out, key=repr)


def test_positions_follow_the_schedule(spark):
    # Source a leads early, source b late; both give 1,500 words.
    rows = [(i, "ab"[i % 2], "en", "w") for i in range(2000)]
    out = curriculum.mix(_docs(spark, rows), weights=(1, 1), drifts=(-1.0, 0.5)).collect()
    for source, drift in ((0, -1.0), (1, 0.5)):
        moments = np.array([p for r in out if r.doc_id % 2 == source for p in r.positions])
        assert len(moments) == 1500
        for t in (0.1, 0.5, 0.9):
            assert abs((moments <= t).mean() - (t + drift * (t * t - t))) < 0.002
    with pytest.raises(ValueError):
        curriculum.mix(_docs(spark, rows), drifts=(2.0,))


# --- clusters ------------------------------------------------------------------

VECTORS = "vec_id bigint, embedding array<float>, label int, cluster string, vector string"


def _plain_clusters(rows, k, rounds):
    kept = [r for r in rows if r[1] is not None and len(r[1]) == 4 and all(x is not None and math.isfinite(x) for x in r[1])]
    points = np.array([[math.floor(8 * x) for x in v] for _, v in kept], np.int64)
    mark = [hashlib.sha256(f"2:{i}".encode()).hexdigest() for i, _ in kept]
    starts = sorted((m, p, n) for n, (m, p) in enumerate(zip(mark, points.tolist())) if kept[n][0] is not None)[:k]
    centroids = np.array([p for _, p, _ in starts])
    for step in range(rounds + 1):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        for j in set(best.tolist()) if step < rounds else ():
            centroids[j] = points[best == j].sum(axis=0) // (best == j).sum()
    return sorted(((i, int(b), int(d[b])) for (i, _), b, d in zip(kept, best, distances)), key=repr)


@pytest.mark.parametrize("spread", [0.5, 40.0])
def test_clusters_equal_a_full_comparison(spark, spread):
    # A small spread gives many ties and copies.
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.float32(random.normal(i % 5, spread, 4))]) for i in range(600)]
    rows += [(None, [1.0] * 4), (601, None), (602, []), (603, [1.0, None, 1.0, 1.0]), (604, [1.0, math.nan, 1.0, 1.0]),
             (605, [1.0, -math.inf, 1.0, 1.0]), (606, [1.0] * 5), rows[7], rows[7]]
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], VECTORS)
    out = clusters.cluster(table, k=9, rounds=3, width=4, scale=8, pivots=3).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in out), key=repr) == _plain_clusters(rows, 9, 3)
    inertia = Counter()
    for r in out:
        inertia[r.cluster] += r.distance
    assert all((r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values())) for r in out)
    assert len({(r.cluster, r.centroid_sha256) for r in out}) == len(inertia)


def test_few_equal_and_huge_vectors(spark):
    rows = [(1, [3e38] * 4, 1, "x", "y"), (2, [2.0] * 4, 1, "x", "y"), (3, [2.0] * 4, 1, "x", "y")]
    table = spark.createDataFrame(rows, VECTORS)
    out = {r.vec_id: (r.distance, r.centroid_sha256) for r in clusters.cluster(table, k=5, rounds=2, width=4, scale=8).collect()}
    assert {i: d for i, (d, _) in out.items()} == {1: 0, 2: 0, 3: 0}
    assert out[2][1] == out[3][1] == hashlib.sha256(b"16,16,16,16").hexdigest()
    assert clusters.cluster(table.limit(0), width=4).count() == 0


def test_bounds_hold_the_true_distance():
    random = np.random.default_rng(3)
    points = random.integers(-300, 300, (200, 16))
    simplex = clusters.Simplex(points[:20], 6)
    apexes = simplex.apexes(points)
    assert apexes.shape == (200, 6)
    mirrored = apexes * ([1] * 5 + [-1])
    for i in range(0, 200, 17):
        true = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        assert (np.linalg.norm(apexes - apexes[i], axis=1) <= true + 1e-6).all()
        assert (np.linalg.norm(apexes - mirrored[i], axis=1) >= true - 1e-6).all()


# --- divergence -----------------------------------------------------------------

def _plain_audit(rows, least, top):
    uses, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, source, lang, text in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        sources[lang].add(source)
    out = []
    for lang in sources:
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        whole = sum((uses[lang, s] for s in sources[lang]), Counter())

        def frequencies(counts):
            total = sum(counts[t] for t in kept)
            return [1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept]

        p = {s: frequencies(uses[lang, s]) for s in sources[lang]}
        q = frequencies(whole)
        for s in sources[lang]:
            pairs = [(-sum((a - b) ** 2 // (a + b) for a, b in zip(p[s], p[o])), o.encode()) for o in sources[lang] - {s}]
            terms = [(-((a - b) ** 2 // (a + b)), t.encode()) for a, b, t in zip(p[s], q, kept) if uses[lang, s][t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_audit_equals_a_term_by_term_comparison(spark):
    random = np.random.default_rng(1)
    words = ["Wort", "wORT", "água", "ÁGUA", "it's", "x1y", "naïve", "日本語", "a-b", " ", *(f"w{c}{d}" for c in "abcdefgh" for d in "ijklmnop")]
    rows = [
        (i, ["a", "b", "Z", "é", None][i % 5], ["en", "de", None][i % 3],
         " ".join(random.choice(words, int(random.integers(0, 40)))))
        for i in range(240)
    ]
    rows += [(900, "only", "xx", "rare"), (901, "other", "xx", None), (902, "mute", "en", None), (903, "a", "en", ""), rows[3], rows[3],
             (None, "a", "en", "Wort " * 5000)]
    for block in (4000, 7):
        got = sorted(map(tuple, divergence.audit_sources(_docs(spark, rows), least_docs=4, top=5, block=block).collect()))
        assert got == _plain_audit(rows, 4, 5)
    assert divergence.audit_sources(_docs(spark, rows).limit(0)).count() == 0


def test_frequencies_of_huge_counts_are_exact():
    n, total = np.array([0, 1, 3 * 10**12, 7 * 10**12 + 1]), 10**13 + 7
    want = [1 + 10**9 * (int(x) + 2) // (total + 2 * 5) for x in n]
    assert divergence.frequencies(n, total, 5).tolist() == want
