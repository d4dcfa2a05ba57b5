"""Mixing rates against their targets."""

import pytest
from pyspark.sql import functions as F

from storepulse.llm.mixing import fit_rates, labelled_languages, mix, train_domains

SCHEMA = "doc_id long, text string, lang string, rate int"


def totals(rated, domains):
    return rated.agg(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("posterior")[d]) for d in range(domains))).head()


def test_expected_tokens_match_targets(spark):
    rows = [(i, 10 + i % 90, [p, 1 - p - q, q]) for i in range(900) for p, q in [((i % 10) / 10, (i % 3) / 30)]]
    frame = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>").cache()
    whole = sum(r[1] for r in rows)
    for shares in ([0.2, 0.76, 0.04], [0.8, 0.17, 0.03]):
        rated = frame.withColumn("rate", fit_rates(frame, [s * whole for s in shares]))
        assert list(totals(rated, 3)) == pytest.approx([s * whole for s in shares], abs=2e-4 * whole)
        assert rated.agg(F.min("rate")).head()[0] >= 0


def test_small_domains_gain(spark):
    texts = {"en": "the house and the garden of the town", "de": "das haus und der garten in der stadt"}
    rows = [(i, texts["de" if i % 5 == 0 else "en"], "de" if i % 5 == 0 else "en", i) for i in range(200)]
    rows += [(200, None, "en", 0), (201, "", None, 0), (201, "", None, 0), (202, "the house und der garten", None, 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    rated = mix(documents, documents.select("text", F.col("lang").alias("domain"))).collect()
    assert len(rated) == len(rows)
    rate = {r.doc_id: r.rate for r in rated}
    assert rate[0] > rate[202] > rate[1]


def test_too_few_domains_or_documents(spark):
    documents = spark.createDataFrame([(1, "a b", "en", 1), (None, None, None, None)], SCHEMA)
    labelled = documents.select("text", F.col("lang").alias("domain"))
    assert [r.rate for r in mix(documents, labelled).collect()] == [1.0, 1.0]
    both = spark.createDataFrame([("a b", "x"), ("c d", "y")], "text string, domain string")
    assert mix(documents.limit(0), both).count() == 0


def test_rare_domains_are_known(spark):
    rows = [(f"common words {i}", "common") for i in range(300)] + [(f"rare words {i}", f"rare{i}") for i in range(10)]
    model = train_domains(spark.createDataFrame(rows, "text string, domain string"), limit=50)
    assert sorted(model.stages[0].labels) == sorted({domain for _, domain in rows})


def test_labelled_texts_are_drawn_by_id(spark):
    rows = [(i, f"text {i}", "rare" if i % 100 == 0 else "common", i) for i in range(400)] + [(None, "x", "common", 0), (7, None, "common", 0)]
    labels = spark.createDataFrame([(i, 0) for i in range(0, 400, 2)] + [(0, 0), (None, 0)], "doc_id long, toxic int")
    drawn = labelled_languages(spark.createDataFrame(rows, SCHEMA), labels, limit=30).collect()
    assert 30 <= len(drawn) <= 34 and len(set(drawn)) == len(drawn)
    assert {r.text for r in drawn if r.domain == "rare"} == {f"text {i}" for i in (0, 100, 200, 300)}
    assert all(int(r.text.split()[1]) % 2 == 0 for r in drawn)
