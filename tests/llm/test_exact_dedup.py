"""Exact deduplication against a brute-force grouping."""

import hashlib
import re

from storepulse.llm.exact_dedup import drop_duplicates, mark_duplicates

SCHEMA = "doc_id long, text string, hash string, body int"


def test_groups_match_brute_force(spark):
    texts = ["a b", "ab", "a\tb ", "ab", None, "", " \n", "x y", "xy", "long " * 5000, "long" * 5000, "é", "é"]
    rows = [(i, t, "h", i) for i, t in enumerate(texts)] + [(None, "ab", None, None), (3, "ab", "h", 3)]
    result = {}
    for r in mark_duplicates(spark.createDataFrame(rows, SCHEMA)).collect():
        result.setdefault(r.doc_id, []).append(r)
    assert sum(map(len, result.values())) == len(rows)

    bare = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    for doc_id, text, *_ in rows:
        group = [(i, t or "") for i, t, *_ in rows if bare(t) == bare(text)]
        keep = min(group, key=lambda r: (-len(r[1]), r[0] is None, r[0]))[0]
        for r in result[doc_id]:
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), doc_id == keep)
            assert r.text_sha256 == hashlib.sha256(bare(text).encode()).hexdigest()


def test_dropping_keeps_one_whole_row_per_text(spark):
    rows = [(1, "a b", "first", 1), (2, "a  b", "longer", 2), (3, "c", None, 3), (3, "c", None, 3), (None, None, "n", 0)]
    kept = drop_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mark_duplicates(empty).count() == 0
    assert drop_duplicates(empty).count() == 0
