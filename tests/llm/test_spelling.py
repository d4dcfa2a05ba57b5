"""Spelling variants against comparing all words. The words are made up for the test."""

import random
from collections import Counter

import pytest

from storepulse.llm.spelling import runs_of_letters, spelling_variants

SCHEMA = "word string, n int, near string"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plainly(words, letters):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= letters).items() if n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return rows


@pytest.mark.parametrize("seed", range(2))
def test_matches_comparing_all_words(spark, seed):
    rng = random.Random(seed)
    words = [None, "", "short"] * 9 + ["x" * 3000] * 5 + ["x" * 3001] * 30 + ["chaina"] * 5 + ["chainb"] * 26 + ["chbinb"] * 140
    for _ in range(250):
        words += ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8)))] * rng.choice([1, 4, 5, 6, 30])
    frame = spark.createDataFrame([(w, 0, "clash") for w in words], SCHEMA).repartition(4)
    assert {tuple(r) for r in spelling_variants(frame, least_letters=5).collect()} == plainly(words, 5)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_of_letters(spark):
    texts = [(1, "Straße, ÉCOLE-garden's x1garden GARDEN"), (2, None), (None, ""), (3, "ŁódźŁódźy")]
    found = runs_of_letters(spark.createDataFrame(texts, "doc_id long, text string"), least=5).collect()
    assert sorted(tuple(r) for r in found) == [(1, "garden"), (1, "garden"), (1, "garden"), (1, "straße"), (1, "École")]
