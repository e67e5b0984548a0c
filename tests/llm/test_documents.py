"""Operators on documents, against brute force on small invented rows."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from mensura.llm import decontaminate, line_templates, packing, quality, repeats, simhash, token_counts
from mensura.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns whose names the operators use themselves.
CLASHING = ", key int, row int, lines int, drops int, fingerprint int, component_id int, kept int, line int"


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(400)).translate(str.maketrans("0123456789", "klmnopqrst")) for _ in range(n)]


def make(spark, texts, schema=SCHEMA + CLASHING):
    extra = schema.count(",") - 1
    return spark.createDataFrame([(i, t, *[None] * extra) for i, t in texts], schema).repartition(3)


def odd_rows(rng):
    """Invented texts: null, empty, blank, very long, repeated, and one without an id."""
    one = " ".join(words(rng, 80))
    return [(1, None), (2, ""), (3, " \n\t "), (4, one), (5, one), (5, one), (None, one), (None, None), (6, "é ö x"),
            (7, " ".join(words(rng, 30_000))), (8, "x" * 100_000)]


def all_operators(spark, docs):
    labels = spark.createDataFrame([(4, 1, 0), (None, 1, 0), (5, None, None)], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, "one two three four five six seven")], "item_id bigint, text string")
    folder = os.environ["TOKENIZER_DIR"]
    return {
        "quality": quality.score_documents(docs, labels),
        "good": quality.keep_good_documents(docs, labels),
        "lines": line_templates.drop_recurring_lines(docs),
        "near": simhash.near_duplicates(docs),
        "one_each": simhash.keep_one_of_each(docs),
        "leaks": decontaminate.find_items(docs, benchmark),
        "clean": decontaminate.drop_contaminated(docs, benchmark),
        "repeats": repeats.repeated_passages(docs),
        "tokens": token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model"),
        "packed": packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken"),
    }


def test_odd_rows_have_defined_results(spark):
    rows = odd_rows(random.Random(1))
    docs = make(spark, rows)
    out = {name: df.collect() for name, df in all_operators(spark, docs).items()}
    n = len(rows)
    assert len(out["quality"]) == len(out["lines"]) == len(out["near"]) == len(out["tokens"]) == n
    assert len(out["clean"]) == n and not out["leaks"]
    assert {r.doc_id for r in out["quality"] if r.kept} <= {4, 5, 7, None}
    groups = {r.doc_id: r.component_id for r in out["near"] if r.doc_id}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == groups[5] == 4
    kept = Counter(r.doc_id for r in out["one_each"])
    assert kept == {1: 1, 4: 1, 6: 1, 7: 1, 8: 1, None: 2}
    assert {(r.doc_id, r.start_word, r.end_word) for r in out["repeats"]} == {(4, 0, 80), (5, 0, 80), (None, 0, 80)}
    assert sum(r.length for r in out["packed"] if r.doc_id == 1) == 1


def test_empty_tables(spark):
    docs = make(spark, [])
    for name, df in all_operators(spark, docs).items():
        assert df.collect() == [], name
    for name in ("good", "lines", "one_each", "clean"):
        assert all_operators(spark, docs)[name].columns == docs.columns


def test_components_match_union_find(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 440)]
    root = {}

    def find(a):
        while root.setdefault(a, a) != a:
            a = root[a]
        return a

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {a: find(a) for a in root if find(a) != a}


@pytest.mark.parametrize("most_pairs", [1, 32])
def test_links_connect_all_values_within_two_bits(spark, most_pairs):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    marks = sorted({c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}) for c in centres for _ in range(40)})
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    got = components(simhash.links(spark.createDataFrame(signed, "fingerprint bigint"), 2, most_pairs)).collect()
    root = {s: s for s, in signed} | {r.node: r.root for r in got}
    groups = {}
    for s, r in root.items():
        groups.setdefault(r, set()).add(s)
    want, left = [], {s for s, in signed}
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            near = {b for b in left for a in edge if ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
            left, edge = left - near, near
        want.append(group)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want))


def test_fingerprint_by_hand():
    text = "The cat sat On the MAT the cat sat on É"
    split = "the cat sat on the mat the cat sat on É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(split[i : i + 3]).encode(), 42) for i in range(len(split) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_quality_measures_by_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        text = "".join(rng.choice(["a ", "b ", "é ", "c\n", "#x\t", "\n", "  "]) for _ in range(rng.randrange(60)))
        split = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        seen = Counter(tuple(split[i : i + 3]) for i in range(len(split) - 2))
        inside = {i + k for i in range(len(split) - 2) for k in range(3) if seen[tuple(split[i : i + 3])] > 1}
        lines = [x for x in text.split("\n") if x.strip()]
        want = (len(split), sum(map(len, split)), text.count("#"), len(lines) - len(set(lines)), len(inside))
        assert quality.measures(text.encode()) == want


def test_quality_verdict_on_held_out_texts(spark):
    rng = random.Random(5)
    # Invented: ordinary words, and words wrapped in symbols.
    texts = [(i, " ".join(w if i % 4 else f"%%{w}&&".upper() for w in words(rng, 150))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.score_documents(make(spark, texts), labels).collect()}
    assert all(got[i] == (i % 4 > 0) for i in range(100, 200))


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(6)
    shared = [words(rng, n) for n in (49, 50, 51, 70, 120)]
    texts = []
    for i in range(60):
        parts = [words(rng, rng.randrange(40)) for _ in range(3)]
        for part in parts:
            part += rng.choice(shared)
        texts.append((i, sum(parts, [])))
    size = 50
    seen = Counter(tuple(t[k : k + size]) for _, t in texts for k in range(len(t) - size + 1))
    want = set()
    for i, t in texts:
        inside = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - size + 1):
            if seen[tuple(t[k : k + size])] > 1:
                inside[k : k + size] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(int)])))
        want |= {(i, int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])}
    got = repeats.repeated_passages(make(spark, [(i, " ".join(t)) for i, t in texts])).collect()
    assert {tuple(r) for r in got} == want


def test_benchmark_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(7)
    items = [words(rng, n) for n in (5, 8, 11, 14, 20, 33, 50, 90, 300)]
    texts, want = [], set()
    for i in range(120):
        text = words(rng, rng.randrange(200))
        if i % 2:
            number = i // 2 % len(items)
            item = list(items[number])
            if len(item) >= 50:  # one changed word costs five shingles
                item[rng.randrange(len(item))] = "changed"
            text[rng.randrange(len(text) + 1) :] = item + words(rng, 20)
            want.add((i, number))
        texts.append((i, " ".join(text).title()))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")
    docs = make(spark, texts)
    for per_pass in (5_000, 4):
        found = decontaminate.find_items(docs, benchmark, items_per_pass=per_pass).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == set(range(0, 120, 2))


def test_token_counts_match_the_best_segmentation():
    scores = token_counts.read_scores(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    trie = token_counts.Trie(scores)
    for word in sorted({"▁the", "▁there", "▁therefore", "▁zzxq", "▁naïve", "▁日本語", "▁", "▁a", "▁ab"}):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + size * trie.byte_score, -best[end - 1][1] - size)]
            ways += [(best[a][0] + scores[word[a:end]], -best[a][1] - 1) for a in range(end) if word[a:end] in scores]
            score, count = max(ways)
            best.append((score, -count))
        assert trie.tokens(word) == best[-1][1], word


def test_packing_keeps_every_token_and_limit(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokens = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rng = random.Random(8)
    glue = [" ", "  ", "\n", " \n", "'s ", " ", " 　", "\t", ", "]
    texts = {i: "".join(w + rng.choice(glue) for w in words(rng, rng.randrange(1, 900))) for i in range(80)}
    texts |= {80: "<|endoftext|>", 81: "a <|endoftext|><|endoftext|> b  <|endoftext|>\n", 82: "<|endoftext|x> <|EndOfText|>"}
    docs = make(spark, list(texts.items()))
    got = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", 512, 6, 400, held=16).toPandas()
    for i, text in texts.items():
        ids = np.array([*tokens.encode(text, add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in got[got.doc_id == i].sort_values("start").itertuples():
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() <= 512 and len(pieces) <= 6 and pieces.loss_tokens.sum() <= 400


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(9)
    body = [" ".join(words(rng, 40)) for _ in range(60)]
    copies = "\n".join(" ".join(words(rng, 30)) for _ in range(4))
    texts = [(i, f"Page {i} of 60\n{b}\nThis was posted by {b.split()[0]} on the city forum board\nAll rights reserved") for i, b in enumerate(body)]
    texts += [(100 + i, copies) for i in range(50)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(make(spark, texts), counts=True).collect()}
    assert all(got[i].text == body[i] and got[i].n_dropped == 3 for i in range(60))
    assert all(got[100 + i].text == copies and got[100 + i].n_dropped == 0 for i in range(50))


def test_a_shared_line_goes_where_it_is_the_longest(spark):
    rng = random.Random(10)
    notice = " ".join(words(rng, 90))
    posts = [" ".join(words(rng, 12)) for _ in range(40)]
    got = line_templates.drop_recurring_lines(make(spark, [(i, f"{p}\n\n{notice}") for i, p in enumerate(posts)])).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"{p}\n" for i, p in enumerate(posts)}


def test_edited_copies_neither_save_a_footer_nor_lose_their_text(spark):
    rng = random.Random(11)
    footer = "Subscribe to our weekly letter"
    bodies = [" ".join(words(rng, 40)) for _ in range(30)]
    page = [words(rng, n) for n in (60, 50, 30, 20)]
    texts = [(i, f"{b}\n{footer}") for i, b in enumerate(bodies)]
    for i in range(100, 400):  # each copy has one changed word in any of its lines
        copy = [list(line) for line in page]
        line = rng.choice(copy)
        line[rng.randrange(len(line))] = words(rng, 1)[0]
        texts.append((i, "\n".join([*map(" ".join, copy), footer])))
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(make(spark, texts)).collect()}
    assert got == {i: t.removesuffix(f"\n{footer}") for i, t in texts}


def test_a_sentence_in_all_long_lines_saves_no_footer(spark):
    rng = random.Random(14)
    shared, footer = " ".join(words(rng, 12)), "Printed with care by the city press"
    bodies = [f"{' '.join(words(rng, 40))} {shared}" for _ in range(40)]
    got = line_templates.drop_recurring_lines(make(spark, [(i, f"{b}\n{footer}") for i, b in enumerate(bodies)]))
    assert {r.doc_id: r.text for r in got.collect()} == dict(enumerate(bodies))


def test_one_stays_of_each_text_not_of_each_id(spark):
    rng = random.Random(15)
    a, b = (" ".join(words(rng, 60)) for _ in range(2))
    kept = simhash.keep_one_of_each(make(spark, [(4, a), (5, a), (5, b), (6, b), (6, b)])).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(4, a), (5, b)]


def test_headings_that_begin_alike_stay(spark):
    rng = random.Random(12)
    texts = [(i, f"How to make {words(rng, 1)[0]}\nHow to make {' '.join(words(rng, 2))}\n{' '.join(words(rng, 40))}") for i in range(40)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(make(spark, texts)).collect()}
    assert got == dict(texts)


def test_templates_that_begin_alike_are_told_apart(spark):
    rng = random.Random(13)
    names = [words(rng, 1)[0] for _ in range(60)]
    kinds = ["Sent in by {} for the garden pages", "Sent in by {} from our travel desk", "Sent in by {}"]
    texts, want = [], {}
    for i in range(180):  # a third of the lines are ordinary ones of the same length and beginning
        body = " ".join(words(rng, 40))
        line = kinds[i % 3].format(names[i // 3]) + (" " + " ".join(words(rng, 4)) if i % 3 == 2 else "")
        texts.append((i, f"{body}\n{line}"))
        want[i] = texts[-1][1] if i % 3 == 2 else body
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(make(spark, texts)).collect()}
    assert got == want
