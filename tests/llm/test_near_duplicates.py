"""Near-duplicate groups against brute force."""

import re

import numpy as np
import pytest

from storepulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, component string, set_key int"


def expected_groups(rows, width, threshold):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            union = len(sets[a] | sets[b])
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * union and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


@pytest.mark.parametrize(("width", "threshold"), [(3, 90), (5, 80)])
def test_matches_brute_force(spark, width, threshold):
    rng = np.random.default_rng(width)
    words = np.array([f"w{i}" for i in range(60)])
    texts = [None, "", " \n ", "one", "One", "two words", "a b c", " a B c\t"]
    for _ in range(25):
        base = rng.choice(words, rng.integers(3, 120)).tolist()
        for _ in range(rng.integers(1, 16)):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 4)):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy + ["and a common line at the end"] * int(rng.integers(0, 2))))
            base = copy if rng.random() < 0.4 else base
    ids = rng.permutation(len(texts)).tolist()
    rows = list(zip(ids, texts))
    documents = spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA).repartition(4)
    expected = expected_groups(rows, width, threshold)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, width, threshold).collect()}
    assert found == expected
    assert len({c for _, c in found.values()}) < len(found) - 20
    if width == 5:
        kept = {r.doc_id for r in drop_near_duplicates(documents).collect()}
        assert kept == {i for i, (_, c) in expected.items() if i == c}


def test_no_rows_and_no_ids(spark):
    rows = [(None, "a b c d", None, 0), (1, "a b c d", None, 0), (1, "a b c d", None, 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.component_id or 0 for r in near_duplicate_groups(documents).collect()) == [0, 1, 1]
    assert near_duplicate_groups(documents.limit(0)).count() == 0
