"""Exact nearest neighbours by a block matrix join.

Vectors are packed into tiles. A pair of tiles is compared by one product of
8-bit codes; the rounding error of the codes bounds how far a product can be off,
so only pairs that may still be among the nearest are computed from the vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
TILE_ROWS = 1024
#: The others are dealt into this many lanes, or more while the queries' copies stay fewer than the others.
LEAST_LANES = 64
#: Queries whose nearest so far are kept in a task before they are handed on.
HELD_QUERIES = 65_536
TILE_SCHEMA = "dimension int, tile long, ids binary, vectors binary"
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL, empty nor zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pack_tiles(vectors: DataFrame) -> DataFrame:
    """Pack rows of (vec_id, vector) into tiles of up to TILE_ROWS vectors of one dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), batch.column("vector")
            sizes = rows.value_lengths().to_numpy()
            for dimension in np.unique(sizes):
                own = np.flatnonzero(sizes == dimension)
                own = own[_first_of_each(ids[own], rows.take(pa.array(own)))]
                for start in range(0, len(own), TILE_ROWS):
                    at = own[start : start + TILE_ROWS]
                    values = rows.take(pa.array(at)).flatten().to_numpy()
                    kind = "<f4" if values.dtype == np.float32 else "<f8"
                    tile = {"dimension": int(dimension), "tile": int(ids[at[0]])}
                    tile |= {"ids": ids[at].astype("<i8").tobytes(), "vectors": values.astype(kind).tobytes()}
                    yield pa.RecordBatch.from_pylist([tile], schema=TILE_ARROW)

    return vectors.mapInArrow(pack, TILE_SCHEMA)


def _first_of_each(ids: np.ndarray, vectors: pa.ListArray) -> list[int]:
    """The positions of rows without those that repeat an earlier id and vector."""
    if len(np.unique(ids)) == len(ids):
        return list(range(len(ids)))
    return list({(i, tuple(v)): k for k, (i, v) in reversed([*enumerate(zip(ids.tolist(), vectors.to_pylist()))])}.values())[::-1]


TILE_ARROW = pa.schema([("dimension", pa.int32()), ("tile", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())])


class Codes:
    """A tile's vectors as whole numbers from -127 to 127 times a scale for each vector."""

    def __init__(self, ids: bytes, vectors: bytes, dimension: int):
        self.ids = np.frombuffer(ids, dtype="<i8")
        kind = f"<f{len(vectors) // (len(self.ids) * dimension)}"  # single or double precision, as stored
        self.vectors = np.frombuffer(vectors, dtype=kind).reshape(-1, dimension).astype(np.float64)
        largest = np.abs(self.vectors).max(axis=1, keepdims=True)
        self.unit = self.vectors / largest  # no overflow in squares, however large the vectors are
        self.codes = np.rint(self.unit * 127).astype(np.int8)
        self.scale = largest[:, 0] / 127
        self.length = np.linalg.norm(self.unit, axis=1) * largest[:, 0]
        self.error = np.linalg.norm(self.unit - self.codes / 127.0, axis=1) * largest[:, 0]


def nearest_in_tile(queries: Codes, others: Codes, neighbours: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """For each query its nearest vectors of one tile as (distance, id), nearest first."""
    # Products of 8-bit codes are whole numbers, which floating point adds exactly up to 2**53
    # (2**24 for single precision: 1,040 dimensions).
    kind = np.float32 if queries.codes.shape[1] <= 1040 else np.float64
    products = (queries.codes.astype(kind) @ others.codes.astype(kind).T).astype(np.float64)
    products *= queries.scale[:, None] * others.scale[None, :]
    squares = queries.length[:, None] ** 2 + others.length[None, :] ** 2
    off = queries.error[:, None] * others.length[None, :] + (queries.length + queries.error)[:, None] * others.error[None, :]
    off = 2 * off + 1e-9 * squares  # what rounding of the doubles themselves may add
    estimate = squares - 2 * products
    estimate[queries.ids[:, None] == others.ids[None, :]] = np.inf
    count = min(neighbours, len(others.ids)) - 1
    reach = np.partition(estimate + off, count, axis=1)[:, count]
    for i, near in enumerate(estimate - off <= reach[:, None]):
        at = np.flatnonzero(near & (others.ids != queries.ids[i]))
        distances = np.sqrt(((others.vectors[at] - queries.vectors[i]) ** 2).sum(axis=1))
        yield int(queries.ids[i]), heapq.nsmallest(neighbours, zip(distances.tolist(), others.ids[at].tolist()))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each query row its nearest other vectors by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, the distance in double
    precision; ties go to the smaller id. A row without an id, or with a vector
    that is NULL, empty, zero or not finite, takes no part; only vectors of the
    same dimension are compared. Rows that repeat an id and vector count once.
    A query without any other vector has no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"), is_query.alias("asked"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    asked = rows.where("asked").select("vec_id", "vector")
    total, queries = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    query_tiles = pack_tiles(asked.repartition(1 + queries // TILE_ROWS, "vec_id"))
    other_tiles = pack_tiles(rows.select("vec_id", "vector"))

    # Every lane holds all query tiles and a share of the others.
    lanes = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(LEAST_LANES, total // max(queries, 1)))
    left = query_tiles.select(
        "dimension", F.col("tile").alias("query_tile"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
    )
    right = other_tiles.withColumn("lane", F.pmod(F.xxhash64("tile"), F.lit(lanes)).cast("int"))
    # Spark's estimate of the query tiles leaves out their copies, so it would broadcast them all through the driver.
    # From the left side, a query tile meets its lane's others one after another, so its nearest are soon complete.
    pairs = left.hint("merge").join(right, ["dimension", "lane"]).drop("lane", "tile", "query_tile")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}

        def handed_on() -> pa.RecordBatch:
            found = [(q, i, d) for q, near in best.items() for d, i in near]
            best.clear()
            columns = list(zip(*found)) if found else [[]] * 3
            arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())]
            return pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                pair = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                queries = Codes(pair["query_ids"], pair["query_vectors"], pair["dimension"])
                others = Codes(pair["ids"], pair["vectors"], pair["dimension"])
                for query, near in nearest_in_tile(queries, others, neighbours):
                    best[query] = list(islice(_distinct(heapq.merge(best.get(query, ()), near)), neighbours))
                if len(best) >= HELD_QUERIES:
                    yield handed_on()
        yield handed_on()

    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = pairs.mapInArrow(search, FOUND_SCHEMA).distinct()
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def _distinct(near: Iterator[tuple[float, int]]) -> Iterator[tuple[float, int]]:
    last = None
    for item in near:
        if item != last:
            yield item
        last = item


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
