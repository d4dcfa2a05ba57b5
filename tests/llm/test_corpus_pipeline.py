"""The stages on a small corpus; its texts are made up for the test."""

import numpy as np

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark, scratch_dir):
    rng = np.random.default_rng(1)
    words = {lang: np.array([f"{lang}{a}{b}" for a in "aeiou" for b in "bcdfghjklm"]) for lang in ("en", "de")}
    rows = []
    for i in range(300):
        lang = "de" if i % 6 == 0 else "en"
        text = " ".join(rng.choice(words[lang], 60)) + (" blockhead nitwit" if i % 5 == 1 else "")
        rows.append((i, text, lang, "s", len(text)))
    rows += [(300, rows[2][1] + " ", "en", "s", 0), (301, rows[3][1] + " end", "en", "s", 0), (302, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 1)) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")

    docs, seen = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        folder = f"{scratch_dir}/{name}"
        stage(spark, docs, scratch_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = sorted(r.doc_id for r in docs.collect())
    clean = [i for i in range(303) if i >= 300 or i % 5 != 1]
    assert seen["toxicity"] == clean
    assert seen["exact dedup"] == [i for i in clean if i != 2]  # 300 is longer
    assert seen["near duplicates"] == [i for i in clean if i not in (2, 301)]
    assert sorted(set(seen["mixing"])) == seen["near duplicates"]
    assert len(seen["mixing"]) > len(seen["near duplicates"])

    pieces = run(spark, scratch_dir).collect()
    assert {r.doc_id for r in pieces} == set(seen["near duplicates"])
    assert all(len(r.ids) == r.length > 0 for r in pieces)
