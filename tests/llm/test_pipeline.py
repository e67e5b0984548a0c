"""The whole way from documents to packed sequences."""

import os
import random

import corpus_pipeline
from tests.llm.test_documents import SCHEMA, words


def test_only_clean_text_reaches_the_sequences(spark, workdir):
    rng = random.Random(3)
    footer = "Printed with care by the city press"
    # Few different words, so that what is learned from the labelled texts holds for the others.
    common = words(rng, 25)
    bodies = {i: " ".join(rng.choices(common, k=150)) for i in range(40)}
    item = " ".join(rng.choices(common, k=40))
    texts = {i: f"{body}\n{footer}" for i, body in bodies.items()}
    texts[100] = texts[3]  # a copy
    texts[101] = f"{' '.join(rng.choices(common, k=80))}\n{item}\n{footer}"  # holds a benchmark item
    texts[102] = "too short"
    texts[103] = "again and again " * 100
    texts[104] = None
    rows = [(i, t, "en", "a", len(t or "")) for i, t in texts.items()]
    for name, data, schema in (
        ("documents", rows, SCHEMA),
        ("labels", [(i, 1, 0) for i in range(20)] + [(102, 0, 0)], "doc_id bigint, quality int, toxic int"),
        ("benchmark", [(1, item)], "item_id bigint, text string"),
    ):
        spark.createDataFrame(data, schema).coalesce(2).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    pieces = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in pieces} == set(bodies)
    clean = spark.createDataFrame([(i, b, "en", "a", 0) for i, b in bodies.items()], SCHEMA)
    want = {r.doc_id: r.doc_tokens for r in corpus_pipeline.pack(spark, clean, workdir).collect()}
    assert {r.doc_id: r.doc_tokens for r in pieces} == want
