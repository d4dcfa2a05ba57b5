"""Toxic passages and documents, learned from labelled documents.

A word's score is the log-odds of meeting it in a toxic rather than a clean
document, less what chance may explain. Added up along a text, the scores fall in clean prose and rise in toxic
passages; the highest-rising segments are the passages. How high a segment rises
by chance in a clean text grows with the logarithm of its length, by the theory of
extreme values, which makes short and long documents comparable.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.tokens import text_slices

#: Labelled documents that the word scores and the calibration are learned from, at most.
TRAINING_DOCUMENTS = 20_000
#: A document with this score or more counts as toxic.
THRESHOLD = 0.3
#: Words are also counted by their first letters, so that unseen forms of a word have a score.
STEM_LETTERS = 5
#: These counts, the priors and the drift did best in cross-validation over training documents.
#: Least documents with a word and with a stem that get a score of their own.
LEAST_WORD, LEAST_STEM = 10, 3
#: Weight of the Dirichlet priors in documents: all words for a stem, the stem for a word.
STEM_PRIOR, WORD_PRIOR = 5.0, 10.0
#: Taken from each word's score, so that chance gains in long clean texts don't add up.
DRIFT = 0.75
LETTERS = re.compile(r"[^\W\d_]+")
PASSAGES = "array<struct<start: int, end: int, score: double>>"


@dataclass
class ToxicityModel:
    """Scores of words and stems, and the calibration of a document's evidence."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    #: Logarithm of the extreme-value constant: how many places per word a chance segment may start.
    log_k: float = -math.inf
    #: Without evidence, one document in ten counts as toxic.
    intercept: float = math.log(1 / 9)
    slope: float = 1.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        plain = [letters(w) for w in words]
        found = (self.words.get(w, self.stems.get(w[:STEM_LETTERS], 0.0)) for w in plain)
        return np.fromiter(found, dtype=np.float64, count=len(words)) - DRIFT

    def chance(self, words: np.ndarray | int) -> np.ndarray:
        """The score that a segment reaches by chance in clean texts of so many words."""
        return np.maximum(0.0, self.log_k + np.log1p(words))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * evidence, -40, 40)))


def letters(word: str) -> str:
    """The first run of letters of a word in lower case, or the word if it has none."""
    found = LETTERS.search(word)
    return found[0].lower() if found else word


def split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of texts in a row, and the offset of each text in them."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    return words.flatten().dictionary_encode(), words.offsets.to_numpy() - words.offsets[0].as_py()


def scored(model: ToxicityModel, texts: pa.Array) -> list[np.ndarray]:
    """The word scores of each text. A word that follows itself adds nothing."""
    words, bounds = split(texts)
    codes = words.indices.to_numpy()
    scores = model.word_scores(words.dictionary.to_numpy(zero_copy_only=False).tolist())[codes]
    repeated = np.concatenate([[False], codes[1:] == codes[:-1]])[: len(codes)]
    repeated[bounds[:-1][bounds[:-1] < len(codes)]] = False  # a text's first word follows none
    scores[repeated] = -DRIFT
    return [scores[i:j] for i, j in zip(bounds, bounds[1:])]


def toxic_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in linear time."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        low, high, start = sums[i], sums[i + 1], i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j -= 1
            if j < 0 or found[j][1] >= high:
                found.append((low, high, start, i + 1))
                break
            low, start = found[j][0], found[j][2]
            del found[j:]
    return [(start, end, float(high - low)) for low, high, start, end in found]


def largest_rise(scores: np.ndarray) -> float:
    """The score of the best segment; 0 if no word has a positive one."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    return float((sums - np.minimum.accumulate(sums)).max())


def judge(model: ToxicityModel, texts: pa.Array) -> tuple[list[float], list[list[tuple[int, int, float]]]]:
    """For each text the evidence that it is toxic, and its significant passages.

    The evidence sums up what the passages score beyond the height that chance
    reaches in a text of that length; without any passage it is what is missing.
    """
    evidence, passages = [], []
    for own in scored(model, texts):
        chance = float(model.chance(len(own)))
        best = largest_rise(own)
        passages.append([s for s in toxic_segments(own) if s[2] > chance] if best > chance else [])
        evidence.append(sum(s[2] - chance for s in passages[-1]) or best - chance)
    return evidence, passages


def count_words(labelled: DataFrame) -> DataFrame:
    """Clean and toxic documents with each word and each stem. A word counts once
    in a document, however often it is repeated there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, bounds = split(part.column("text"))
                names = [letters(w) for w in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
                indices, counts = words.indices.to_numpy(), (Counter(), Counter())
                for toxic, i, j in zip(part.column("toxic").to_pylist(), bounds, bounds[1:]):
                    own = {names[k] for k in set(indices[i:j].tolist())}
                    counts[toxic].update(f"word {w}" for w in own)
                    counts[toxic].update({f"stem {w[:STEM_LETTERS]}" for w in own})
                terms = list(counts[0].keys() | counts[1].keys())
                arrays = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
                yield pa.RecordBatch.from_arrays(arrays, ["term", "clean", "toxic"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long")
    return counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def beyond_chance(log_odds: float, clean: float, toxic: float) -> float:
    """Log-odds drawn towards 0 by one standard error."""
    error = math.sqrt(1 / (clean + 0.5) + 1 / (toxic + 0.5))
    return math.copysign(max(0.0, abs(log_odds) - error), log_odds)


def word_model(counts: list[tuple[str, int, int]]) -> ToxicityModel:
    """Log-odds of stems, with all words as their prior, and of words, with their stem as prior."""
    logit = lambda share: math.log(share / (1 - share))
    stems = {t[5:]: (c, x) for t, c, x in counts if t.startswith("stem ")}
    clean, toxic = (sum(v) for v in zip(*stems.values())) if stems else (0, 0)
    usual = (toxic + 1) / (clean + toxic + 2)
    shares = {s: (x + STEM_PRIOR * usual) / (c + x + STEM_PRIOR) for s, (c, x) in stems.items()}
    words = {
        t[5:]: beyond_chance(logit((x + WORD_PRIOR * shares.get(t[5 : 5 + STEM_LETTERS], usual)) / (c + x + WORD_PRIOR)) - logit(usual), c, x)
        for t, c, x in counts if t.startswith("word ")
    }
    return ToxicityModel(words, {s: beyond_chance(logit(shares[s]) - logit(usual), c, x) for s, (c, x) in stems.items()})


def fit_chance(model: ToxicityModel, rises: np.ndarray, lengths: np.ndarray) -> None:
    """Place the extreme-value distribution by its upper twentieth in clean texts."""
    beyond = rises - np.log1p(lengths) if len(rises) else np.zeros(1)
    model.log_k = float(np.quantile(beyond, 0.95) + math.log(-math.log(0.95)))


def fit_probability(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression of the labels on the evidence, drawn towards the model's present values."""
    prior = np.array([model.intercept, model.slope])
    at, x = prior.copy(), np.column_stack([np.ones(len(evidence)), np.clip(evidence, -20, 20)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -40, 40)))
        gradient = x.T @ (p - toxic) + (at - prior)
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
        at[1] = max(at[1], 0.05)  # more evidence never lowers the score
    model.intercept, model.slope = map(float, at)


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic: 0 or 1).

    Of more than `limit` labelled documents, those with the smallest hash of their
    id are used. A quarter of them is kept from the word counts and calibrates the
    scores. Labels other than 0 and 1 are ignored; without labelled documents every
    text gets a low score.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .withColumn("draw", F.xxhash64("doc_id")).orderBy("draw", "doc_id").limit(limit)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    for_scores = F.pmod("draw", F.lit(4)) == 0
    least = F.when(F.col("term").startswith("word "), LEAST_WORD).otherwise(LEAST_STEM)
    counts = count_words(labelled.where(~for_scores)).where(F.col("clean") + F.col("toxic") >= least)
    model = word_model([tuple(r) for r in counts.collect()])

    calibration = labelled.where(for_scores).select("text", "toxic")
    rises, words, toxic = _measured(calibration, model)
    fit_chance(model, rises[~toxic], words[~toxic])
    evidence, _, toxic = _measured(calibration, model)
    fit_probability(model, evidence, toxic)
    return model


def _measured(labelled: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The evidence, number of words and label of each calibration document. Until
    the chance height is fitted, the evidence is the score of the best segment."""
    fitted = model.log_k > -math.inf

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text")
                words = [len(own) for own in scored(model, texts)]
                found = judge(model, texts)[0] if fitted else [largest_rise(own) for own in scored(model, texts)]
                arrays = [pa.array(found, pa.float64()), pa.array(words, pa.int64()), part.column("toxic")]
                yield pa.RecordBatch.from_arrays(arrays, ["evidence", "words", "toxic"])

    rows = labelled.mapInArrow(measure, "evidence double, words long, toxic int").collect()
    evidence, words, toxic = (np.array(c) for c in zip(*rows)) if rows else (np.empty(0),) * 3
    return evidence, words, toxic.astype(bool)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, from 0 to 1, and `toxic_passages` to documents with a `text`.

    A passage has the positions of its first word and after its last one, counted
    from 0 in the text split at ASCII white space, and its score. NULL counts as an
    empty text, which has no passages and a low score. Columns of these two names
    are replaced; all rows stay, repeated ones too.
    """
    kept = [c for c in documents.columns if c not in ("toxicity", "toxic_passages")]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = documents.select(*kept).schema.add("toxicity", "double")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", toxic_passages {PASSAGES}"
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                evidence, passages = judge(shared.value, part.column("text"))
                found = [[dict(zip(("start", "end", "score"), s)) for s in own] for own in passages]
                arrays = [pa.array(shared.value.probability(np.array(evidence))), pa.array(found, passage)]
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], [*kept, "toxicity", "toxic_passages"])

    return documents.select(*kept).mapInArrow(score, schema)


def held_out(rows: DataFrame) -> Column:
    """Whether a row's document is kept from training: a quarter of them, by id."""
    return F.crc32(rows["doc_id"].cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned without the held-out quarter."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = score_documents(documents, train(documents, labels.where(~held_out(labels))))
    toxic = F.col("toxicity") >= THRESHOLD
    return scored.select(
        "doc_id", held_out(scored).alias("held_out"), F.col("toxicity").alias("score"), toxic.cast("int").alias("predicted")
    )
