"""Exact deduplication of documents by content hash, with the bytes compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """The text with all ASCII white space deleted; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _longest_first(doc_id: Column, text: Column) -> Column:
    """Sorts first the text that stays: the longest, then the smallest id, NULL last."""
    characters = F.length(F.coalesce(text, F.lit("")))
    return F.struct((-characters).alias("characters"), doc_id.isNull().alias("unnamed"), doc_id.alias("id"))


def mark_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the document that stands for its group of equal texts.

    Texts are equal when they are identical without ASCII white space; NULL and
    empty texts are equal. The 128-bit hash leads equal texts to one task, and
    grouping on the text itself there keeps texts apart that share a hash.
    Copies are counted before the shuffle, so a large group moves few rows.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Of equal texts
    the one with the most characters stays, then the smallest id; a NULL id
    comes last. Rows that repeat an id are counted each, and are all kept if
    that id is. Other columns of the input are ignored; an empty input gives no
    rows.
    """
    body = F.col("body")
    rows = documents.select(
        F.col(id_column).alias("doc_id"), without_white_space(F.col(text_column)).alias("body"),
        _longest_first(F.col(id_column), F.col(text_column)).alias("order"),
    )
    groups = (
        rows.groupBy(F.unhex(F.md5(body)).alias("hash"), "body")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("order").alias("best"))
        .select("hash", F.sha2(body, 256).alias("text_sha256"), "group_size", F.col("best.id").alias("keep_id"))
    )
    keyed = rows.select("doc_id", F.unhex(F.md5(body)).alias("hash"), F.sha2(body, 256).alias("text_sha256"))
    return keyed.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One whole row for each group of equal texts, chosen as in mark_duplicates."""
    row = documents.select(
        F.struct(*documents.columns).alias("row"), without_white_space(F.col(text_column)).alias("body"),
        _longest_first(F.col(id_column), F.col(text_column)).alias("order"),
    )
    best = row.groupBy(F.unhex(F.md5("body")), "body").agg(F.min_by("row", "order").alias("row"))
    return best.select("row.*")


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the document that stays."""
    return mark_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
