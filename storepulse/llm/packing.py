"""Packing of tokenized documents into training sequences with little padding.

Documents are cut into full windows and a remainder. Only the number of
remainders of each length matters for the packing, and there are fewer lengths
than tokens in a window, so the plan stays small whatever the corpus holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.storage import stored
from storepulse.llm.tokens import default_vocabulary, ship_vocabulary, text_slices, worker_encoder

CAPACITY = 4096
#: Parts into which the pieces of one length are numbered, each by its own task.
LANES = 64

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids array<int>"
PLAN_SCHEMA = "length long, first long, windows long, uses long, base long, sequence long"


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths that fill a window closest to its capacity, by minimum bin slack.

    The longest length is always used. Bit n of `reached` says that the lengths
    seen so far can sum to n; the sums before each length are kept, from which
    the number of its uses is read backwards.
    """
    longest = max(counts)
    gap = capacity - longest
    within = (1 << (gap + 1)) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        copies = min(counts[length] - (length == longest), gap // length)
        if copies > 0:
            steps.append((length, reached))
            part = 1
            while copies > 0:
                part = min(part, copies)
                reached |= (reached << (part * length)) & within
                copies -= part
                part *= 2
            if reached >> gap:
                break
    uses, total = {longest: 1}, reached.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            uses[length] = uses.get(length, 0) + 1
    return uses


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Rows of PLAN_SCHEMA that give every piece, numbered within its length, its place.

    Each filling is repeated as often as the counts allow, which uses up a length
    nearly every time; so the plan grows with the number of lengths, not of pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    taken = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        uses = fill_window(left, capacity)
        windows = min(left[length] // n for length, n in uses.items())
        base = 0
        for length, n in uses.items():
            plan.append((length, taken[length], windows, n, base, sequence))
            base += n * length
            taken[length] += n * windows
            left[length] -= n * windows
            if not left[length]:
                del left[length]
        sequence += windows
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a `length` between 1 and the capacity.

    Each piece lies in one sequence, pieces of a sequence follow one another
    without gaps from offset 0, and no sequence exceeds the capacity. Rows that
    repeat are packed each. An empty input gives no rows. The pieces should be a
    written table, as they are read more than once.
    """
    names = pieces.columns
    # Counting the pieces of a lane needn't read their ids.
    lane = F.pmod(F.xxhash64(*(n for n in names if n != "ids")), F.lit(LANES)).alias("lane")
    rest = pieces.where(F.col("length") < capacity).select("*", lane)
    counts = rest.groupBy("length", "lane").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    # At most capacity * LANES rows.
    before = counts.select("length", "lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_windows(histogram, capacity)

    in_lane = F.row_number().over(Window.partitionBy("length", "lane").orderBy(*names))
    place = F.col("number") - F.col("first")
    packed = (
        rest.withColumn("in_lane", in_lane)
        .join(F.broadcast(before), ["length", "lane"])
        .withColumn("number", F.col("before") + F.col("in_lane") - 1)
        .join(F.broadcast(pieces.sparkSession.createDataFrame(plan, PLAN_SCHEMA)), "length")
        .where((place >= 0) & (place < F.col("windows") * F.col("uses")))
        .select(
            *names,
            (F.col("sequence") + place % F.col("windows")).alias("sequence_id"),
            (F.col("base") + F.floor(place / F.col("windows")) * F.col("length")).alias("offset"),
        )
    )
    sequences = max((r[5] + r[2] for r in plan), default=0)
    full = pieces.where(F.col("length") == capacity).select(
        *names, (F.monotonically_increasing_id() + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(full)


def document_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and cut them into windows of the capacity and a remainder.

    Returns a row of PIECE_SCHEMA for each piece, with its token ids. A NULL or empty
    text has one piece, its end id.
    """
    name = ship_vocabulary(documents.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(name)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                tokens = np.diff(bounds)
                pieces = -(-tokens // capacity)
                row = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                cuts = np.append(bounds[:-1][row] + start, bounds[-1]).astype(np.int32)
                columns = [
                    part.column("doc_id").take(pa.array(row)), *(pa.array(c) for c in (start, np.diff(cuts).astype(np.int64), tokens[row])),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids.view("<i4"))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of each document with its token ids, its sequence and its offset there."""
    return pack(stored(document_pieces(documents, vocabulary, capacity), "pieces"), capacity)


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids, as little-endian 32-bit integers, in place of the ids."""
    kept = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, bounds = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(values[i:j]) for i, j in zip(bounds, bounds[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sums], [*kept, "ids_crc32"])

    digests = packed.select(*kept, "ids").mapInArrow(digest, packed.select(*kept).schema.add("ids_crc32", "long"))
    return digests.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with checksums of their ids."""
    return with_checksums(pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), default_vocabulary()))
