"""Documents that share most of their word shingles, by an exact set-similarity join.

Two sets can only be alike if their rarest members overlap, so an index from these
members to the sets finds all candidates. Two relations between sets save most of
the work: equal sets are compared once, and each set is compared with the head of its
index lists first. From what two sets share with the same head follows what they can
share with each other, so the sets around one head are compared only where they also
share a member that the head lacks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.storage import stored
from storepulse.llm.tokens import text_slices

#: Shingles that are known as frequent, at most: 8 bytes each in every task.
FREQUENT = 200_000
#: A shingle is counted where so many documents of one slice of the input have it.
LOCAL_COUNT = 3
FACTOR = np.uint64(0x9E3779B97F4A7C15)

HEAD_SCHEMA = "a long, b long, inside long, linked boolean, outside array<long>"
SET_SCHEMA = "doc_id long, n_shingles long, set_key binary, prefix array<long>"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes. Words are runs
    without ASCII white space, A-Z in lower case; a text of fewer words than the
    width has one shingle, and one without words none."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False)[coded.indices.to_numpy()] if len(names) else np.empty(0, np.uint64)
    present = np.asarray(names != "", dtype=bool)[coded.indices.to_numpy()] if len(names) else np.empty(0, bool)
    # White space at either end of a text leaves an empty word there.
    bounds = np.concatenate([[0], np.cumsum(present)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
    hashes = hashes[present]

    def joined(words: np.ndarray, size: int) -> np.ndarray:
        made = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            made = (made ^ words[k : k + len(made)]) * FACTOR
            made ^= made >> np.uint64(29)
        return made

    shingles = joined(hashes, width)
    return [
        np.unique(shingles[i : j - width + 1] if j - i >= width else joined(hashes[i:j], j - i) if j > i else hashes[:0])
        for i, j in zip(bounds, bounds[1:])
    ]


def frequent_shingles(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and their order by frequency.

    They only set the order in which a set's members are indexed: counts below
    LOCAL_COUNT in a slice may be missed, which costs time but no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, counts = np.unique(np.concatenate(shingle_sets(part.column("text"), width)), return_counts=True)
                often = counts >= LOCAL_COUNT
                arrays = [pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, ["shingle", "n"])

    counted = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    shingles, counts = top["shingle"].to_numpy(dtype=np.int64).view(np.uint64), top["n"].to_numpy(dtype=np.int64)
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def least_size(size: Column | int, threshold: int):
    """The smallest set that can reach the threshold, in hundredths, with one of this size."""
    return -(-size * threshold // 100) if isinstance(size, int) else F.ceil(size * threshold / 100)


def least_shared(n: Column, m: Column, threshold: int) -> Column:
    """The fewest members that sets of these sizes share if they reach the threshold."""
    return F.ceil((n + m) * threshold / (100 + threshold))


def indexed_sets(documents: DataFrame, width: int, threshold: int) -> DataFrame:
    """Each document's set: its size, a 128-bit key and the rarest members, of which two sets that reach the threshold share at least one."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets, keys, prefixes = shingle_sets(part.column("text"), width), [], []
                for own in sets:
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    at = np.searchsorted(known, own)
                    count = np.zeros(len(own), dtype=np.int64)
                    if len(known):
                        at[at == len(known)] = 0
                        count = np.where(known[at] == own, counts[at], 0)
                    rarest = np.argsort(count, kind="stable")[: len(own) - least_size(len(own), threshold) + 1]
                    prefixes.append(own[rarest].view(np.int64))
                arrays = [
                    part.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                    pa.array(keys, pa.binary()), pa.array(prefixes, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "set_key", "prefix"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, SET_SCHEMA)


def with_members(pairs: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """Pairs (a, b) of documents with the members of both sets, `left` and `right`."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = [own.tobytes() for own in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "members"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(shingles, "doc_id long, members binary"), "shingle-sets")
    left = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("members").alias("left")), "a")
    return left.join(sets.select(F.col("doc_id").alias("b"), F.col("members").alias("right")), "b").select("a", "b", "left", "right")


def member_arrays(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for left, right in zip(batch.column("left"), batch.column("right")):
        yield tuple(np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (left, right))


def verified(pairs: DataFrame, documents: DataFrame, width: int, threshold: int) -> DataFrame:
    """The pairs (a, b) of documents whose sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in member_arrays(batch):
                common = len(x) + len(y) - len(np.union1d(x, y))
                alike.append(100 * common >= threshold * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return with_members(pairs, documents, width).mapInArrow(compare, "a long, b long")


def compared_with_heads(pairs: DataFrame, documents: DataFrame, width: int, threshold: int) -> DataFrame:
    """A row of HEAD_SCHEMA for each set a and the head b of its index lists.

    `inside` is the number of members that a shares with the head and `linked` says
    whether they reach the threshold. `outside` has members of a that the head lacks,
    in hash order: any set that reaches the threshold with a, and has the same head,
    shares one of these or has at least `least_size` members in the head, as has a.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, y in member_arrays(batch):
                outside = np.setdiff1d(x, y, assume_unique=True)
                inside = len(x) - len(outside)
                linked = 100 * inside >= threshold * (len(y) + len(outside))
                # As many members outside must be shared as the head can't supply.
                missing = max(1, least_size(len(x), threshold) - inside)
                rows.append((inside, linked, outside[: len(outside) - missing + 1].view(np.int64)))
            columns = zip(*rows) if rows else [[]] * 3
            types = [pa.int64(), pa.bool_(), pa.list_(pa.int64())]
            arrays = [batch.column("a"), batch.column("b"), *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, ["a", "b", "inside", "linked", "outside"])

    return with_members(pairs, documents, width).mapInArrow(compare, HEAD_SCHEMA)


def similarity_links(sets: DataFrame, documents: DataFrame, width: int, threshold: int) -> DataFrame:
    """Links (a, b) that connect all documents of the given sets which reach the
    threshold, directly or through others. Each set has one document here."""
    entries = sets.select("doc_id", "n_shingles", F.size("prefix").alias("indexed"), F.posexplode("prefix").alias("position", "shingle"))
    sizes = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("listed"))
    lists = stored(entries.join(sizes.where("listed > 1").select("shingle"), "shingle", "left_semi"), "shingle-index")

    # Sets of similar size meet at the head of their list: the one with the fewest indexed
    # members of its own, which is the closest to what a group of edited copies has in common.
    own = lists.groupBy("doc_id").agg((F.first("indexed") - F.count(F.lit(1))).alias("own"))
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100.0 / threshold)))
    banded = lists.join(own, "doc_id").select("shingle", "doc_id", "own", band.alias("band"))
    heads = banded.groupBy("shingle", "band").agg(F.min(F.struct("own", "doc_id")).alias("head"))
    heads = heads.select("shingle", "band", F.col("head.doc_id").alias("head"))
    met = banded.join(heads, ["shingle", "band"]).where("head <> doc_id").groupBy("doc_id", "head").agg(F.count(F.lit(1)).alias("n"))
    first = met.groupBy("doc_id").agg(F.max(F.struct("n", -F.col("head"))).alias("best"))
    pairs = first.where("best.n > 1").select(F.col("doc_id").alias("a"), (-F.col("best.col2")).alias("b"))
    around = stored(compared_with_heads(pairs, documents, width, threshold), "near-heads")

    # Documents that are connected through heads already need no further comparison.
    linked = around.where("linked").select("a", "b")
    groups = connected_components(linked).withColumnRenamed("node", "doc_id")
    relation = around.join(sets.select(F.col("doc_id").alias("a"), "n_shingles"), "a").where(F.col("inside") * 2 >= F.col("n_shingles"))
    relation = relation.select(F.col("a").alias("doc_id"), "n_shingles", F.col("b").alias("head"), "inside", "linked", "outside")
    relation = stored(relation.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "head-relations")

    placed = lists.select("shingle", "doc_id", "n_shingles", "position").join(groups, "doc_id", "left")
    placed = placed.join(relation.select("doc_id", "head", "inside", "linked"), "doc_id", "left").withColumns({
        "component": F.coalesce("component", "doc_id"), "head": F.coalesce("head", "doc_id"),
        "inside": F.coalesce("inside", "n_shingles"), "linked": F.coalesce("linked", F.lit(True)),
    })
    placed = stored(placed, "placed-index")
    outside = relation.select("doc_id", "n_shingles", "component", "head", F.explode("outside").alias("shingle"))
    found = [pairs_across_heads(placed, threshold), pairs_inside_head(placed, threshold), pairs_outside_head(outside, threshold)]
    pairs = stored(possible_pairs(reduce(DataFrame.union, found).distinct(), sets, threshold), "similar-pairs")
    return linked.union(verified(pairs, documents, width, threshold))


def unconnected(threshold: int) -> Column:
    """Rows x and y are of different components, and of sizes that can reach the threshold."""
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    return (F.col("x.component") != F.col("y.component")) & (F.least(n, m) >= least_size(F.greatest(n, m), threshold))


def enough_behind(threshold: int) -> Column:
    """All that two sets share comes at or after their first shared member, so that one has
    enough members behind it in both sets. Lists are skipped beyond these positions."""
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    return F.least(n - F.col("x.position"), m - F.col("y.position")) >= least_shared(n, m, threshold)


def met_pairs(x: DataFrame, y: DataFrame, keys: list[str], close: Column) -> DataFrame:
    same = reduce(Column.__and__, (F.col(f"x.{k}") == F.col(f"y.{k}") for k in keys))
    return x.alias("x").join(y.alias("y"), same & close).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))


def pairs_across_heads(placed: DataFrame, threshold: int) -> DataFrame:
    """Pairs that meet in an index list and have different heads.

    A group of edited copies shares its head. The largest such group of each list is
    compared with the others only, never with itself.
    """
    shares = placed.groupBy("shingle", "head").agg(F.count(F.lit(1)).alias("n"))
    lists = shares.groupBy("shingle").agg(F.max(F.struct("n", "head")).alias("largest"), F.sum("n").alias("listed"))
    mixed = lists.where("listed > largest.n").select("shingle", F.col("largest.head").alias("largest"))
    placed = placed.join(mixed, "shingle").withColumn("in_largest", F.col("head") == F.col("largest")).drop("largest")
    once = F.col("y.in_largest") | (F.col("x.doc_id") < F.col("y.doc_id"))
    close = (F.col("x.head") != F.col("y.head")) & once & unconnected(threshold) & enough_behind(threshold)
    return met_pairs(placed.where("not in_largest"), placed, ["shingle"], close)


def pairs_inside_head(placed: DataFrame, threshold: int) -> DataFrame:
    """Pairs of one head that may share enough in it, where one isn't linked to the head:
    it lies inside, but the head is too large."""
    within = placed.where(F.col("inside") >= least_size(F.col("n_shingles"), threshold))
    shared = least_shared(F.col("x.n_shingles"), F.col("y.n_shingles"), threshold)
    close = (F.col("x.doc_id") != F.col("y.doc_id")) & (F.least("x.inside", "y.inside") >= shared)
    return met_pairs(within.where("not linked"), within, ["shingle", "head"], close & unconnected(threshold) & enough_behind(threshold))


def pairs_outside_head(outside: DataFrame, threshold: int) -> DataFrame:
    """Pairs of one head that share a member which the head lacks. Most of these members
    are a set's own, so the lists are short however large the group is."""
    listed = outside.groupBy("head", "shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    outside = outside.join(listed, ["head", "shingle"], "left_semi")
    return met_pairs(outside, outside, ["head", "shingle"], (F.col("x.doc_id") < F.col("y.doc_id")) & unconnected(threshold))


def possible_pairs(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose indexed members leave it possible that they reach the threshold:
    what isn't indexed of a set adds at most `rest` - 1 to the indexed members they share."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("prefix").alias(f"prefix_{name}"))
    n, m = F.col("n_a"), F.col("n_b")
    rest = F.greatest(least_size(n, threshold), least_size(m, threshold))
    shared = F.size(F.array_intersect("prefix_a", "prefix_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(shared + rest - 1 >= least_shared(n, m, threshold)).select("a", "b")


def near_duplicate_groups(documents: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Each document's n_shingles and component_id, the smallest doc_id that links reach.

    Documents are linked when the Jaccard similarity of their sets of shingles of
    `width` words is at least `threshold` hundredths. NULL and empty texts have no
    shingles and are linked with nothing. A row without an id has no component;
    rows that repeat an id count as one document where they are linked.
    """
    sets = stored(indexed_sets(documents, width, threshold), "shingle-prefixes")
    named = sets.where("doc_id is not null and n_shingles > 0")
    distinct = stored(
        named.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix")),
        "distinct-sets",
    )
    components = connected_components(similarity_links(distinct, documents, width, threshold))
    by_set = distinct.select("set_key", F.col("doc_id").alias("node")).join(components, "node", "left")
    by_set = by_set.select("set_key", F.coalesce("component", "node").alias("component"))
    empty = F.col("n_shingles") == 0
    return (
        sets.select("doc_id", "n_shingles", F.when(~empty, F.col("set_key")).alias("set_key"))
        .join(by_set, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
    )


def drop_near_duplicates(documents: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """The documents without those linked to one with a smaller id, all columns unchanged."""
    groups = near_duplicate_groups(documents, width, threshold)
    dropped = groups.where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(documents, width=3, threshold=90)
