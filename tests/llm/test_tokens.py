"""Token ids, packing and token files against whole-text encoding."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm.packing import CAPACITY, fill_window, pack, pack_documents, with_checksums
from storepulse.llm.storage import fresh_folder, stored
from storepulse.llm.token_files import MANIFEST_SCHEMA, SEQUENCE_LENGTH, read_documents, read_sequences, write_token_files
from storepulse.llm.tokens import END_ID, WordEncoder, default_vocabulary

SCHEMA = "doc_id long, text string, length string, lane int"
TEXTS = [
    "", "  ", None, "It's <|endoftext|>x. <|ENDOFTEXT|> İ Å. ÀÉ, ΑΣ. x\x1cy z.,. don't 12.5, a.b, É. ß. 're.",
    "​, ﻿q. 你好. x̀, Å.", "word " * 9000, "Stop. stop, STOP stop.", "same text", "same text",
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i * 7 % 9, t, None, i) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def expected():
    tokenizer = WordEncoder(default_vocabulary()).tokenizer
    ids = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID]
    return {i * 7 % 9: np.array(ids(t), dtype="<u4") for i, t in enumerate(TEXTS)}


def test_words_encode_as_whole_texts(expected):
    ids, bounds = WordEncoder(default_vocabulary()).encode(pa.array(TEXTS))
    assert len(bounds) == len(TEXTS) + 1 and bounds[-1] == len(ids)
    assert all(np.array_equal(ids[a:b], expected[i * 7 % 9]) for i, (a, b) in enumerate(zip(bounds, bounds[1:])))


def test_files_round_trip(spark, documents, expected):
    folder = fresh_folder(spark, "files")
    manifest = stored(write_token_files(documents, default_vocabulary(), folder), "manifest")
    start = 0
    for row in sorted(read_documents(manifest).collect()):
        ids = expected[row.doc_id]
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert sum(r.documents for r in manifest.collect()) == len(TEXTS)

    files = manifest.orderBy("first_id").collect()
    found = [read_sequences(r.path) for r in files]
    assert all(t.schema.field("ids").type.list_size == SEQUENCE_LENGTH for t in found)
    held = [np.stack(t["ids"].to_numpy())[np.stack(t["mask"].to_numpy())] for t in found]
    assert np.array_equal(np.concatenate(held), np.concatenate([expected[i] for i in sorted(expected)]))


def test_files_of_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    manifest = stored(write_token_files(empty, default_vocabulary(), fresh_folder(spark, "none")), "manifest")
    assert manifest.count() == 0
    assert read_documents(spark.createDataFrame([], MANIFEST_SCHEMA)).count() == 0


def test_packed_pieces_cover_every_id_once(documents, expected):
    sequences, pieces = defaultdict(list), defaultdict(list)
    packed = stored(pack_documents(documents, default_vocabulary()), "packed")
    for r in packed.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= CAPACITY
    assert pieces.keys() == expected.keys()
    for doc_id, ids in expected.items():
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids) == (at, len(ids), ids[at : at + r.length].tolist())
            at += r.length
        assert at == len(ids)
    for r in with_checksums(packed).collect():
        assert r.ids_crc32 == zlib.crc32(expected[r.doc_id][r.start : r.start + r.length].tobytes())


def test_window_is_filled_as_closely_as_possible():
    rng = np.random.default_rng(5)
    for _ in range(40):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 30, 5), rng.integers(1, 4, 5))}
        reachable = {0}
        rest = dict(counts)
        rest[max(counts)] -= 1
        for length, n in rest.items():
            reachable = {s + k * length for s in reachable for k in range(n + 1)}
        best = max(s for s in reachable if s + max(counts) <= 40) + max(counts)
        uses = fill_window(counts, 40)
        assert sum(k * n for k, n in uses.items()) == best
        assert all(n <= counts[k] for k, n in uses.items())


def test_a_frequent_length_and_no_pieces(spark):
    rows = [(i, 1500 if i % 3 else 1096) for i in range(3000)] + [(0, 4096), (0, 4096), (None, 1500)]
    packed = pack(stored(spark.createDataFrame(rows, "piece long, length long"), "pieces"))
    fill = packed.groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in fill) == sum(r[1] for r in rows)
    assert max(r[1] for r in fill) == CAPACITY
    assert len(fill) <= sum(r[1] for r in rows) // CAPACITY + 2
    assert pack(spark.createDataFrame([], "piece long, length long")).count() == 0
