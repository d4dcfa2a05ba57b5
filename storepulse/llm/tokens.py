"""Token ids of whole texts, encoded once per distinct word.

The tokenizer drops white space and never joins characters across it, so a
text's ids are the ids of its words in a row. Words repeat far more often than
texts do, which makes encoding distinct words several times cheaper.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

END_ID = 2
END = END_ID.to_bytes(4, "little")
VOCABULARY_FILE = "word_bpe_49k.json"
SLICE_BYTES = 4_000_000
#: Words remembered per Python worker, about 40 MB.
REMEMBERED_WORDS = 200_000
#: Lower-case letters that the tokenizer's normalizer leaves as they are.
LETTERS = "a-zß-öø-ÿ"
PLAIN_WORD = re.compile(f"[{LETTERS}]+")
#: A word closed by one full stop or comma after a letter: the mark is a token of its own.
CLOSING = (".", ",")
CLOSED_WORD = re.compile(f"[{LETTERS}][.,]\\Z")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to every executor; returns the name to load it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class WordEncoder:
    """Encodes batches of texts to ids, remembering words between batches."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        accented = (chr(c) for c in range(ord("ß"), ord("ÿ") + 1))
        self.spelling = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in accented}
        self.known: dict[str, bytes] = {}

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words that aren't known yet. A word of plain letters is one
        unit to the model, so it skips the tokenizer's normalizing and splitting."""
        other = []
        for word in words:
            if PLAIN_WORD.fullmatch(word):
                pieces = self.model.tokenize(word if word.isascii() else word.translate(self.spelling))
                self.known[word] = array("I", [p.id for p in pieces]).tobytes()
            else:
                other.append(word)
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(other, encoded))

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each distinct word."""
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        closed = [w[-1:] in CLOSING and CLOSED_WORD.search(w) is not None for w in words]
        stems = [w[:-1] if c else w for w, c in zip(words, closed)]
        self._learn({*stems, *CLOSING} - known.keys())
        return [known[s] + known[w[-1]] if c else known[s] for s, w, c in zip(stems, words, closed)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, as little-endian unsigned 32-bit integers, and the
        bounds between the texts. Each text is closed by END_ID; a null text counts as empty."""
        texts = pc.fill_null(texts, "")
        special = pc.match_substring(texts, "<|")  # special tokens are matched before letters are lowered
        words = pc.ascii_split_whitespace(pc.if_else(special, texts, pc.ascii_lower(texts)))
        coded = words.flatten().dictionary_encode()
        pieces = [*self._word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), END]
        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        codes = np.insert(coded.indices.to_numpy(), ends, len(pieces) - 1)

        ids, sizes = np.frombuffer(b"".join(pieces), dtype="<u4"), np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        first, size = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        after = np.cumsum(size)
        bounds = np.concatenate([[0], after[ends + np.arange(len(ends))]])
        return ids[np.repeat(first - after + size, size) + np.arange(bounds[-1])], bounds


@functools.lru_cache(maxsize=2)
def worker_encoder(name: str) -> WordEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return WordEncoder(SparkFiles.get(name))


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
