"""Toxicity scores of whole tables, and the pipeline from documents to sequences.

All texts here are made up for the tests.
"""

import random
import zlib

import pytest

import corpus_pipeline
from stockbook.llm.toxicity import toxicity_scores, without_toxic

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
CLEAN, RUDE = "river stone cloud paper window garden letter music".split(), ["grobnik", "vlatzig"]


def text(rng, toxic, n=40):
    found = ["".join(rng.choices("abcdefgh", k=4)) if rng.random() < 0.7 else rng.choice(CLEAN) for _ in range(n)]
    for at in rng.sample(range(n), 8 if toxic else 0):
        found[at] = rng.choice(RUDE)
    return " ".join(found)


@pytest.fixture(scope="module")
def corpus(spark):
    """400 documents, every fourth of them toxic, and labels for all of them."""
    rng = random.Random(4)
    docs = [(k, text(rng, k % 4 == 0), "en", f"s{k % 3}", None) for k in range(400)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(400)], LABELS)


def held(doc):
    return zlib.crc32(str(doc).encode()) % 5 == 0


def test_held_out_labels_are_never_learnt_from(spark, corpus):
    docs, labels = corpus
    odd = spark.createDataFrame([(900, None, None, None, None), (901, "", "en", "s", 0), (None, "river stone", "en", "s", 0), (1, text(random.Random(5), False), "en", "s", 0)], DOCS)
    docs = docs.union(odd)
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == 404 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 400]
    assert all(r.held_out == held(r.doc_id) for r in known)
    apart = [r for r in known if r.held_out]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in apart) >= 0.95 * len(apart)
    turned = labels.selectExpr("doc_id", "quality", "IF(crc32(CAST(doc_id AS STRING)) % 5 = 0, 1 - toxic, toxic) AS toxic")
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.score)
    assert sorted(toxicity_scores(docs, turned).collect(), key=key) == sorted(rows, key=key)


def test_no_documents_and_no_labels(spark, corpus):
    docs, labels = corpus
    assert toxicity_scores(docs.limit(0), labels.limit(0)).count() == 0
    assert without_toxic(docs, labels.limit(0)).count() == docs.count()  # nothing is known to be toxic


def test_the_pipeline_keeps_clean_documents_once_and_packs_them(spark, corpus, scratch_dir):
    docs, labels = corpus
    copies = docs.where("doc_id % 4 = 1 AND doc_id < 100").selectExpr("doc_id + 1000 AS doc_id", "text", "lang", "source", "n_chars")
    docs.union(copies).write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    kept = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    clean = {k for k in range(400) if k % 4}
    assert not {k for k in ids if k >= 1000}
    assert len(ids ^ clean) <= 0.03 * len(clean)
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in pieces} <= ids and len({r.doc_id for r in pieces}) > len(ids) / 3
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
