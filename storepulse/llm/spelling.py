"""Spelling variants of words, found through filters that every task holds.

All words at one edit from a word are generated where the word is and looked up in Bloom
filters of the vocabulary. Hardly any of these edits is a word, so only few have to move
to be compared with the vocabulary itself, which removes what the filters let through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.storage import stored
from storepulse.llm.texts import lower_ascii

#: Latin letters without marks, and those with marks of Western European languages.
RUN = "[A-Za-z\\u00C0-\\u00FF]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word is taken for a variant if its near word is at least so many times as frequent.
RATIO = 5

#: A filter is made of blocks of 64 bits, each for two words on average.
WORDS_PER_BLOCK = 2
#: Blocks of all filters together at most, 32 MB in every task. A vocabulary of more than
#: twice as many words has more lookups that turn out to be no words.
MOST_BLOCKS = 4_000_000
#: Edits that are looked up at once, about 60 bytes each.
EDITS_AT_ONCE = 1_000_000

CANDIDATE_SCHEMA = "word string, n long, near string, shorter boolean"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def letter_values(letters: np.ndarray, length: int) -> np.ndarray:
    """What each letter at each place adds to a word's hash, as places by letters. As a hash
    is their sum, one edit changes it by a difference."""
    place = np.arange(1, length + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return mixed(place + letters.astype(np.uint64)[None, :] * np.uint64(0xD1B54A32D192ED03))


def block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter, and the four bits that it has there."""
    hashes = mixed(hashes)
    bits = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return ((hashes >> np.uint64(24)) % np.uint64(blocks)).astype(np.int64), bits


def by_length(words: pa.Array, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of the words of each length, and their letters as numbers in `letters`."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.searchsorted(letters, np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4"))
    begins = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, codes[begins[rows][:, None] + np.arange(length)]


class VocabularyFilter:
    """A Bloom filter for the words of each length, one after another in `blocks`.

    It is laid out from the number of words of each length, and filled later."""

    def __init__(self, letters: np.ndarray, counts: dict[int, int]):
        self.letters = letters
        scale = min(1.0, MOST_BLOCKS * WORDS_PER_BLOCK / max(1, sum(counts.values())))
        self.sizes = {length: int(n * scale) // WORDS_PER_BLOCK + 1 for length, n in counts.items()}
        ends = np.cumsum(list(self.sizes.values()), dtype=np.int64)
        self.starts = {length: int(end) - self.sizes[length] for length, end in zip(self.sizes, ends)}
        self.blocks: np.ndarray | None = None

    def fill(self, table: pa.Table) -> None:
        self.blocks = np.zeros(sum(self.sizes.values()), dtype=np.uint64)
        self.blocks[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

    def places(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The blocks of the words, and their bits there."""
        for _, codes in by_length(words, self.letters):
            length = codes.shape[1]
            values = letter_values(self.letters, length)
            block, bits = block_and_bits(values[np.arange(length), codes].sum(axis=1), self.sizes[length])
            yield self.starts[length] + block, bits

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        block, bits = block_and_bits(hashes, self.sizes[length])
        return self.blocks[self.starts[length] + block] & bits == bits

    def near(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """Edits of words of one length that may be words: the word's row, the place, and the
        number of the new letter there; None where the letter is left out."""
        length, letters = codes.shape[1], np.arange(len(self.letters))
        values = letter_values(self.letters, length)
        step = max(1, EDITS_AT_ONCE // (length * len(letters)))
        for first in range(0, len(codes), step):
            part = codes[first : first + step]
            own = values[np.arange(length), part]
            whole = own.sum(axis=1)
            changed = (whole[:, None] - own)[:, :, None] + values[None, :, :]
            found = self.may_hold(changed, length) & (part[:, :, None] != letters)
            row, place, letter = np.nonzero(found)
            yield first + row, place, letter
            if length - 1 in self.sizes:
                # The letters behind the one that is left out move on by a place.
                moved = np.zeros_like(own)
                moved[:, :-1] = values[np.arange(length - 1), part[:, 1:]]
                behind = moved[:, ::-1].cumsum(axis=1)[:, ::-1]
                left = own.cumsum(axis=1) - own + behind
                found = self.may_hold(left, length - 1)
                found[:, :-1] &= part[:, :-1] != part[:, 1:]  # of equal neighbours the last one is left out
                row, place = np.nonzero(found)
                yield first + row, place, None


def vocabulary_filter(vocabulary: DataFrame) -> VocabularyFilter:
    """The filters of a vocabulary. Only its letters, lengths and the blocks reach the driver."""
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    known = VocabularyFilter(np.array(sorted(ord(r["letter"]) for r in letters), dtype=np.uint32), counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, bits in known.places(batch.column("word")):
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    filled = vocabulary.select("word").mapInArrow(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    known.fill(filled.toArrow())
    return known


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (word, n, near, near_n) of words that differ by one letter put in, left out or
    replaced, both ways round. The vocabulary holds each word once, with its n."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(vocabulary_filter(vocabulary))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_pylist()
            for rows, codes in by_length(batch.column("word"), known.letters):
                for row, place, letter in known.near(codes):
                    new = [""] * len(row) if letter is None else [chr(c) for c in known.letters[letter]]
                    at = rows[row].tolist()
                    near = [words[i][:p] + c + words[i][p + 1 :] for i, p, c in zip(at, place.tolist(), new)]
                    arrays = [pa.array([words[i] for i in at], pa.string()), pa.array([counts[i] for i in at], pa.int64())]
                    arrays += [pa.array(near, pa.string()), pa.array([letter is None] * len(at), pa.bool_())]
                    yield pa.RecordBatch.from_arrays(arrays, ["word", "n", "near", "shorter"])

    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = vocabulary.select("word", "n").mapInArrow(edits, CANDIDATE_SCHEMA).join(known, "near")
    pairs = stored(pairs.select("word", "n", "near", "near_n", "shorter"), "near-words")
    # A word with a letter put in is found from there, by leaving the letter out.
    longer = pairs.where("shorter").select("near", "near_n", "word", "n")
    return pairs.select("word", "n", "near", "near_n").union(longer)


def with_roots(forms: DataFrame) -> DataFrame:
    """Rows of (word, form) with the `root` that is reached from form to form.

    Each round doubles how far every word has followed its forms, which get more frequent
    each time, so there are few rounds."""
    links = stored(forms.select("word", "form", F.col("form").alias("root")), "form-links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(further, "root", "left").select("word", "form", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = stored(moved, "form-links")
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links


def runs_of_letters(documents: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """Each run of at least `least` letters in each text as (doc_id, word), with A-Z in lower
    case. A NULL text has none."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(RUN), F.lit(0))
    return documents.select("doc_id", F.explode(F.filter(runs, lambda run: F.length(run) >= least)).alias("word"))


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The vocabulary of the rows of `word`, with the more frequent spelling of each variant.

    Words of too few letters or rows, and NULL, are left out. `n` counts a word's rows and
    `n_near` the words at one edit from it. `form` is the most frequent of these, of equally
    frequent ones the first by code points, if it is at least RATIO times as frequent as the
    word; `form_n` is its count. `root` follows the forms to their end, or is the word itself.
    Other columns are left out, and no rows give none.
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    nearest = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = vocabulary.join(nearest, "word", "left")
    is_form = F.col("best.near_n") >= RATIO * F.col("n")
    known = stored(
        known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, F.col("best.near_n")).alias("form_n")),
        "word-forms",
    )
    roots = with_roots(known.where("form is not null")).select("word", "root")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
