"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, as a table, and returns documents with
the same columns; the last one returns the pieces of the packed sequences.

    python corpus_pipeline.py SOURCE_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.exact_dedup import drop_duplicates
from storepulse.llm.mixing import labelled_languages, mix
from storepulse.llm.near_duplicates import drop_near_duplicates
from storepulse.llm.packing import pack_documents
from storepulse.llm.storage import stored
from storepulse.llm.tokens import default_vocabulary
from storepulse.llm.toxicity import THRESHOLD, score_documents, train
from storepulse.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled ones."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, model).where(F.col("toxicity") < THRESHOLD).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of the smaller languages by their mixing rates.

    A rate between two whole numbers is rounded up for its fraction of the documents,
    drawn by id. Every document stays at least once. An empty corpus stays empty.
    """
    rates = mix(docs, labelled_languages(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    copies = rates.groupBy("doc_id").agg(F.greatest(F.lit(1), F.floor(F.max("rate") + drawn)).cast("int").alias("_copies"))
    joined = docs.join(copies, "doc_id", "left")
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))))
    return repeated.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on the written result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    source, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), source).write.parquet(output)
