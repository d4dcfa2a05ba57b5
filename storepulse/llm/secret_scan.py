"""Secrets in texts, found once per distinct text and set of rules.

Each version of a document is a blob, addressed by the hash of its text. A ledger
records which rules have scanned which blobs and what they found. A scan reads only
blobs with rules that the ledger lacks, and a blob's findings then go to every
document that has its text. All work is done by built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.storage import stored

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<start: int, kind: int, rule: string, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A changed pattern needs a new version to be scanned again.

    `value` is the group of the pattern whose length must reach `least`.
    """

    name: str
    version: int
    pattern: str
    value: int = 0
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.name}:{self.version}"


ASSIGN = Rule(
    "assign", 1,
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=6,
)
ACCESS = Rule("access", 1, "AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", 1, "[0-9a-f]{24,}")
PRIVATE_KEY = Rule("private_key", 1, "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----")
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)


def matches_of(text: Column, rule: Rule, kind: int) -> Column:
    """A rule's matches from left to right: their place in this order, `length`, the
    `size` of the rule's value, and `reach`, the characters since the end of the last one."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.length) if rule.value else lengths
    zipped = F.arrays_zip(between.alias("between"), lengths.alias("length"), sizes.alias("size"))
    matches = F.transform(
        zipped, lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("place"), m["length"].alias("length"), m["size"].alias("size"),
            (m["between"] + m["length"]).alias("reach"),
        ),
    )
    # The text after the last match has no length of a match.
    return F.when(text.rlike(rule.pattern), F.filter(matches, lambda m: m["length"].isNotNull()))


def blob_of(text: Column) -> Column:
    """The address of a text; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the texts of documents that some rule hasn't scanned yet.

    Each distinct text is scanned once, by the rules that the ledger has no row for.
    An empty input, or one that is known in full, gives no rows.
    """
    keys = F.array(*(F.lit(r.key) for r in rules))
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", blob_of(F.col("text")))
    # One text for each blob; copies are dropped before the shuffle.
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        pending = blobs.withColumn("rules", keys)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        left = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        pending = blobs.join(seen, "blob", "left").select("blob", "text", left.alias("rules")).where(F.size("rules") > 0)
    none = F.array().cast("array<struct<kind: int, place: int, length: int, size: int, reach: int>>")
    found = [F.coalesce(F.when(F.array_contains("rules", r.key), matches_of(F.col("text"), r, kind)), none) for kind, r in enumerate(rules)]
    # A match ends where all before it in its text have reached. The matches stay in the
    # partitions of their blobs, so neither the sums nor the lists need a shuffle.
    matches = pending.select("blob", "rules", F.explode_outer(F.concat(*found)).alias("m")).select("blob", "rules", "m.*")
    end = F.sum("reach").over(Window.partitionBy("blob", "kind").orderBy("place")).cast("int")
    names = F.array(*(F.lit(r.name) for r in rules))
    least = F.array(*(F.lit(r.least) for r in rules))
    finding = F.struct((F.col("end") - F.col("length")).alias("start"), "kind", F.get(names, F.col("kind")).alias("rule"), "end")
    kept = F.when(F.col("size") >= F.get(least, F.col("kind")), finding)
    return matches.withColumn("end", end).groupBy("blob").agg(
        F.first("rules").alias("rules"), F.array_sort(F.collect_list(kept)).alias("findings"),
    )


def findings_by_document(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each document's columns but the text, with the `findings` of the given rules,
    ordered by start. Texts that the ledger lacks have no findings."""
    present = [r.name for r in rules]
    flat = F.flatten(F.collect_list("findings"))
    merged = ledger.groupBy("blob").agg(F.array_sort(F.filter(F.array_distinct(flat), lambda f: f["rule"].isin(present))).alias("findings"))
    kept = [c for c in documents.columns if c not in ("text", "findings")]
    placed = documents.select(*kept, blob_of(F.col("text")).alias("_blob"))
    empty = F.array().cast(LEDGER_SCHEMA.partition("findings ")[2])
    joined = placed.join(merged.withColumnRenamed("blob", "_blob"), "_blob", "left")
    return joined.select(*kept, F.coalesce("findings", empty).alias("findings"))


def spelled(findings: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, and where they are."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = findings_by_document(documents, stored(scan_unseen(documents), "secret-ledger"))
    of_kind = lambda *names: F.filter("findings", lambda f: reduce(Column.__or__, (f["rule"] == n for n in names)))
    base = (ASSIGN.name, ACCESS.name, HEX.name)
    return found.select(
        "doc_id", *(F.size(of_kind(n)).cast("long").alias(f"n_{n}") for n in base),
        F.sha2(spelled(of_kind(*base)), 256).alias("base_sha256"), spelled(F.col("findings")).alias("spans"),
    )
