"""Licence statements in texts, by likeness to licence templates.

Every template has a phrase that its statements contain. Where a text has the rarest
word pair of one, as many words as the template has are taken around it, wherever
lines or sentences end. They and the template are alike by the Dice coefficient of
their word bigrams: twice the number of bigrams in common over the number of both.
All work is done by built-in column functions.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.license_templates import all_templates

THRESHOLD = 0.8
#: Words of a text that are searched at a time.
CHUNK = 2_000
#: What every licence statement has a match of; other texts aren't split into words.
HINT = (
    r"(?i)licen[cs]e|redistribut|hereby|waived|unencumbered|advertising|permission|furnished|terms[\W_]+of|covered[\W_]+by|"
    r"(?:released|distributed|available|published|provided)[\W_]+under|"
    r"under[\W_]+(?:mit|mpl|apache|gpl|bsd|unlicense)\b"
)
TEMPLATE_SCHEMA = "anchor string, license string, before int, length int, phrases array<string>, bigrams array<string>, longer array<string>"


def template_rows() -> list[tuple]:
    """Rows of TEMPLATE_SCHEMA. `longer` has the words that, right after the template,
    make it the beginning of another licence's, as the 1 after "LGPL version 2"."""
    templates = all_templates()
    pairs_of = lambda words: [f"{a} {b}" for a, b in zip(words, words[1:])]
    frequency = Counter(pair for _, words, _ in templates for pair in set(pairs_of(words)))
    following = defaultdict(set)
    for name, words, _ in templates:
        for i in range(2, len(words)):
            following[" ".join(words[:i])].add((words[i], name))
    rows = []
    for name, words, phrases in templates:
        pairs = pairs_of(words)
        size = phrases[0].count(" ") + 1
        start = next(i for i in range(len(words)) if " ".join(words[i : i + size]) == phrases[0])
        at = min(range(start, start + size - 1), key=lambda i: frequency[pairs[i]])
        longer = sorted({w for w, other in following[" ".join(words)] if other != name})
        rows.append((pairs[at], name, at, len(words), phrases, list(dict.fromkeys(pairs)), longer))
    return rows


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits, as in `license_templates.words_in`."""
    spelled = F.replace(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), F.lit("license:"), F.lit("license is "))
    return F.split(F.trim(F.regexp_replace(spelled, r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams_of(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def find_licenses(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each licence that a document states: doc_id, license and the likeness of its
    best statement.

    Documents without a licence or with a NULL text give no row; rows that repeat an
    id are one document.
    """
    rows = template_rows()
    templates = documents.sparkSession.createDataFrame(rows, TEMPLATE_SCHEMA)
    anchors = sorted({r[0] for r in rows})
    before, after = max(r[2] for r in rows), max(r[3] - r[2] for r in rows) + 1
    # What an explode gives out is computed once, where a plain column would be at each use.
    words = documents.where(F.col("text").rlike(HINT)).select("doc_id", F.explode(F.array(words_of(F.col("text")))).alias("words"))
    # Chunks overlap, so that each statement lies whole in one of them.
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(CHUNK))
    chunks = words.select("doc_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, CHUNK + before + after))).alias("words"))
    pairs = chunks.select("doc_id", "words", F.explode(F.array(bigrams_of(F.col("words")))).alias("pairs"))

    def around(pair: Column, i: Column) -> Column:
        """An anchor with the words around it, and how many of these precede it."""
        left = F.least(i, F.lit(before))
        near = F.struct(pair.alias("anchor"), left.alias("left"), F.slice("words", i - left + 1, left + after).alias("near"))
        return F.when(pair.isin(anchors), near)

    found = pairs.select("doc_id", F.explode(F.filter(F.transform("pairs", around), lambda x: x.isNotNull())).alias("at"))
    met = found.select("doc_id", "at.*").join(F.broadcast(templates), "anchor")
    skipped = F.col("left") - F.col("before")
    own = F.slice("near", F.greatest(skipped, F.lit(0)) + 1, F.col("length") + F.least(skipped, F.lit(0)))
    text = F.concat(F.lit(" "), F.concat_ws(" ", own), F.lit(" "))
    named = F.forall("phrases", lambda p: F.contains(text, F.concat(F.lit(" "), p, F.lit(" "))))
    next_word = F.coalesce(F.get("near", skipped + F.col("length")), F.lit(""))
    stated = met.where(named & ~F.array_contains("longer", next_word))
    compared = stated.select("doc_id", "license", "bigrams", F.explode(F.array(F.array_distinct(bigrams_of(own)))).alias("own"))
    likeness = 2.0 * F.size(F.array_intersect("own", "bigrams")) / (F.size("own") + F.size("bigrams"))
    best = compared.groupBy("doc_id", "license").agg(F.max(likeness).alias("likeness"))
    return best.where(F.col("likeness") >= threshold)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences stated in all documents."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
