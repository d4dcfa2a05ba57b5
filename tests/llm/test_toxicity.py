"""Toxic passages and documents; the texts are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storepulse.llm.toxicity import DRIFT, THRESHOLD, ToxicityModel, score_documents, scored, toxic_segments, train

SCHEMA = "doc_id long, text string, toxicity string, words int"


@pytest.fixture(scope="module")
def corpus():
    """Documents of random words; every seventh has insults. All of it is made up."""
    rng = np.random.default_rng(11)
    words = np.array(["".join(rng.choice(list("aeioumnrst"), 6)) for _ in range(400)])
    rows = []
    for i in range(1400):
        text = rng.choice(words, rng.integers(5, 300)).tolist()
        if i % 7 == 0:
            for at in rng.integers(0, len(text), 3):
                text.insert(at, rng.choice(["blockhead", "Nitwit!", "dullard,"]))
        rows.append((i, " ".join(text), None, i))
    return rows


def test_held_out_documents_are_told_apart(spark, corpus):
    documents = spark.createDataFrame(corpus, SCHEMA)
    labels = documents.select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("toxic"))
    model = train(documents, labels.where("doc_id % 4 <> 2"))
    odd = [(-1, None, None, None), (-2, "", None, 0), (-3, "blockhead " * 20000, "x", 0), (None, "calm", None, 0), (-2, "", None, 0)]
    scored = score_documents(documents.union(spark.createDataFrame(odd, SCHEMA)), model).collect()
    assert len(scored) == len(corpus) + len(odd)
    held = [(r.doc_id % 7 == 0, r.toxicity >= THRESHOLD) for r in scored if r.doc_id is not None and r.doc_id >= 0 and r.doc_id % 4 == 2]
    assert np.mean([a == b for a, b in held]) > 0.98
    assert all(0 <= r.toxicity <= 1 for r in scored)
    assert all(r.toxicity < THRESHOLD and r.toxic_passages == [] for r in scored if not r.text)
    for r in scored:
        if r.doc_id is not None and r.doc_id > 0 and r.doc_id % 7 == 0 and r.toxic_passages:
            assert any("blockhead nitwit! dullard,".find(w.lower()) >= 0 for p in r.toxic_passages for w in r.text.split()[p.start : p.end])


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "any text", None, 1)], SCHEMA)
    model = train(documents, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert [r.toxicity < THRESHOLD for r in score_documents(documents, model).collect()] == [True]
    assert score_documents(documents.limit(0), model).count() == 0


def test_segments_match_their_definition():
    """Brute force: take the best segment, then do the same on both sides of it."""

    def best(scores, at=0):
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        spans = [(sums[j] - sums[i], -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        score, _, i, j = max(spans)
        return [*best(scores[:i], at), (at + i, at + j, score), *best(scores[j:], at + j)]

    rng = np.random.default_rng(2)
    for _ in range(100):
        scores = rng.normal(size=rng.integers(0, 18))
        assert toxic_segments(scores) == [(i, j, pytest.approx(s)) for i, j, s in best(scores)]


def test_scores_do_not_depend_on_the_text_before():
    texts = pa.array(["nitwit", "nitwit", None, "nitwit nitwit"])
    found = [own.tolist() for own in scored(ToxicityModel(words={"nitwit": 3.0}), texts)]
    assert found[0] == found[1] == [3.0 - DRIFT]
    assert found[3] == [3.0 - DRIFT, -DRIFT]
    assert [own.tolist() for own in scored(ToxicityModel(), pa.array([None], pa.string()))] in ([[]], [[-DRIFT]])
