"""Mixing of documents to target weights of their domains, with soft membership.

A classifier learned from labelled rows gives each document a probability for every
domain, so a text in two languages counts towards both. Nonnegative rates, how often
each document is to be read, are then fitted by projected gradient steps until the
expected tokens of each domain match the targets.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.storage import stored

#: Labelled rows that the classifier is fitted on, at most, besides those of rare domains.
TRAINING_ROWS = 5_000
#: Rows of each domain that it is fitted on at least, where there are as many.
LEAST_OF_DOMAIN = 20
#: Hashed words that the classifier knows.
FEATURES = 1 << 13
#: A domain's weight is its share of the tokens to this power; below 1, small domains gain.
TEMPERATURE = 0.7
STEPS = 30
#: Largest error of a domain's tokens, relative to all tokens, at which the steps end.
TOLERANCE = 1e-4


def draw(rows: DataFrame, key: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """Rows of (key, domain) to learn from: of more than `limit` rows those whose keys have
    the smallest hash, and of domains that are rare among these more rows or all."""
    drawn = stored(rows.orderBy(F.xxhash64(key), "domain").limit(limit), "domain-draw")
    common = drawn.groupBy("domain").count().where(F.col("count") >= LEAST_OF_DOMAIN)
    is_common = F.col("domain").isin([r["domain"] for r in common.collect()])
    in_domain = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64(key)))
    rare = rows.where(~is_common).withColumn("place", in_domain).where(F.col("place") <= LEAST_OF_DOMAIN).drop("place")
    return stored(drawn.where(is_common).union(rare), "domain-sample")


def train_domains(labelled: DataFrame, limit: int = TRAINING_ROWS) -> PipelineModel:
    """Learn domains from some rows of (text, domain), as `draw` picks them; every domain is
    known. Rows without a text or domain are left out."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("domain").isNotNull()).select("text", "domain")
    chosen = draw(rows, "text", limit)
    return Pipeline(
        stages=[
            StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\x20\x09-\x0D]+"),
            HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
            Normalizer(inputCol="counts", outputCol="features"),
            LogisticRegression(regParam=1e-3, maxIter=25, family="multinomial"),
        ]
    ).fit(chosen)


def with_posteriors(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """doc_id, n_tokens (words of the text) and `posterior`, the probability of each domain."""
    body = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scored = PipelineModel(model.stages[1:]).transform(body)
    return scored.select("doc_id", F.size("words").cast("long").alias("n_tokens"), vector_to_array("probability").alias("posterior"))


def fit_rates(documents: DataFrame, targets: list[float] | None = None, temperature: float = TEMPERATURE) -> Column:
    """The rate of each row of (n_tokens, posterior), as a column expression.

    The rates are the nonnegative ones closest to 1 whose expected domain tokens
    match `targets`, given in tokens. Without targets, domains are weighted by their
    share to the power `temperature`, and the largest keeps its tokens. Where no
    rates reach the targets, the closest ones found are taken. Each step is one pass
    that adds up the tokens of the domains; only these sums are collected.
    """
    domains = len(documents.select("posterior").head()[0])
    share = [F.col("posterior")[d] for d in range(domains)]

    def measured(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they respond to each domain's pull."""
        rate = rate_of(pull)
        moved = F.when(rate > 0, F.col("n_tokens")).otherwise(0)
        sums = [F.sum(F.col("n_tokens") * rate * p) for p in share] + [F.sum(moved * p * q) for p in share for q in share]
        row = np.array(documents.agg(*(c.alias(f"c{i}") for i, c in enumerate(sums))).head(), dtype=float)
        return row[:domains], row[domains:].reshape(domains, domains)

    pull = best = np.zeros(domains)
    totals, response = measured(pull)
    whole, least = max(1.0, totals.sum()), np.inf
    if targets is None:
        weights = np.maximum(totals, 1e-9) ** temperature
        targets = weights * totals.max() / weights.max()
    for _ in range(STEPS):
        missing = (np.array(targets) - totals) / whole
        if np.abs(missing).max() < least:
            best, least = pull, np.abs(missing).max()
        if least <= TOLERANCE:
            break
        # The gradient of the squared error, scaled by the response so that one step suffices
        # unless it takes rates below 0, where they are projected back.
        pull = pull + np.linalg.solve(response / whole + 1e-9 * np.eye(domains), missing)
        totals, response = measured(pull)
    return rate_of(best)


def rate_of(pull: np.ndarray) -> Column:
    """A document's rate: 1 and its domains' pulls, projected to 0 or more."""
    return F.greatest(F.lit(0.0), sum((F.col("posterior")[d] * float(x) for d, x in enumerate(pull)), F.lit(1.0)))


def mix(documents: DataFrame, labelled: DataFrame, targets: list[float] | None = None) -> DataFrame:
    """Every document's doc_id, n_tokens, posterior and rate.

    A NULL or empty text has no tokens to speak of and the rate of an average text.
    Without documents, or with fewer than two domains among the labelled rows, all
    rates are 1. Rows that repeat are rated each.
    """
    if len(labelled.where("text is not null and domain is not null").select("domain").distinct().take(2)) < 2:
        plain = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+")).cast("long")
        return documents.select("doc_id", plain.alias("n_tokens"), F.array(F.lit(1.0)).alias("posterior"), F.lit(1.0).alias("rate"))
    rows = stored(with_posteriors(documents, train_domains(labelled)), "posteriors")
    if rows.isEmpty():
        return rows.withColumn("rate", F.lit(1.0))
    return rows.withColumn("rate", fit_rates(rows, targets))


def labelled_languages(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """Texts of some labelled documents with their language as domain, enough to learn from.

    The documents are drawn by their ids, so that only the texts of those drawn are moved.
    Rows that repeat an id are drawn each.
    """
    named = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("domain"))
    drawn = draw(named.join(labels.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", limit)
    return documents.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def document_mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rate of every document in a mix that favours the smaller languages."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return mix(documents, labelled_languages(documents, labels))
