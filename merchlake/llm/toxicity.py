"""Toxicity scores from averaged subword embeddings under a linear softmax.

A word is the average of the embeddings of itself and of its character sequences, so a
misspelt insult still shares most of its vectors with the known one. Words are averaged
over phrases of a few words, and a text scores as its most toxic phrase does: a few insults
in a long text would vanish in an average over all of it. Embeddings and the softmax layer are
trained jointly in numpy on a bounded sample of labelled texts; the model has a fixed size
and is broadcast, and each text is scored whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.tables import read_table

BUCKETS = 1 << 17
DIMENSIONS = 8
#: Words averaged together, and the least number that an average divides by.
PASSAGE = 4
SHORTEST = 2
#: Most labelled texts that training takes, in the order of a hash of their ids.
SAMPLE = 4000
#: Length of a training step for the embeddings and for the softmax weights.
STEPS = 3.0, 0.05
WORD = re.compile(r"\w+")


def subwords(word: str) -> list[int]:
    """Embedding numbers of a word: the word itself, then its sequences of 4 and 5 characters."""
    marked = f"<{word}>".encode()
    parts = [marked, *{marked[i:i + n] for n in (4, 5) for i in range(len(marked) - n + 1)}]
    return [crc32(part) % BUCKETS for part in parts]


class WordScores(dict):
    """Toxicity of words, computed when first asked for; emptied at its limit."""

    def __init__(self, values: np.ndarray, limit: int = 150_000):
        super().__init__()
        self.values_by_bucket, self.limit = values, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        score = float(self.values_by_bucket[subwords(word)].mean())
        if len(word) <= 64:
            self[word] = score
        return score


def _passages(words: int) -> np.ndarray:
    """First word of each passage; passages of one text differ by one word at most."""
    count = -(-words // PASSAGE)
    return np.arange(count) * words // max(count, 1)


class ToxicityModel:
    """Embeddings and softmax weights of two classes; their product is all that scoring needs."""

    def __init__(self, embeddings: np.ndarray, weights: np.ndarray, bias: float):
        self.embeddings, self.weights, self.bias = embeddings, weights, bias
        self.words = WordScores(embeddings @ (weights[1] - weights[0]))

    def __reduce__(self):
        return ToxicityModel, (self.embeddings, self.weights, self.bias)

    def score(self, text: str | None) -> float:
        """Probability of the toxic class, between 0 and 1."""
        words = WORD.findall((text or "").lower())
        strongest = 0.0
        if words:
            values = np.fromiter(map(self.words.__getitem__, words), float, len(words))
            starts = _passages(len(words))
            sizes = np.maximum(np.diff(np.append(starts, len(words))), SHORTEST)
            strongest = float((np.add.reduceat(values, starts) / sizes).max())
        return float(1 / (1 + np.exp(-np.clip(strongest + self.bias, -30, 30))))


def train(texts: list[str], toxic: np.ndarray, turns: int = 150, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax layer by gradient descent over all texts at once.

    The first turns spread each label over all passages of a text; later ones only follow
    its most toxic passage. Steps have a set length but keep the gradient's direction, so
    what many texts share is learnt long before what is peculiar to one. Every fifth text
    only tells after which turn the model was best. Without texts of both classes, every
    text gets the known rate.
    """
    toxic = np.asarray(toxic, float)
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.stack([np.full(DIMENSIONS, -0.5), np.full(DIMENSIONS, 0.5)]).astype(np.float32)
    bias = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 1.5)))
    known: dict[str, int] = {}
    numbers, starts, sizes, owner, used = array("i"), [], [], [], []
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        if words:
            first = _passages(len(words))
            starts.append(first + len(numbers))
            sizes.append(np.maximum(np.diff(np.append(first, len(words))), SHORTEST))
            owner.append(np.full(len(first), len(used)))
            numbers.extend(known.setdefault(word, len(known)) for word in words)
            used.append(i)
    toxic = toxic[used]
    judges = np.arange(len(used)) % 5 == 4
    if not 0 < toxic[~judges].sum() < (~judges).sum():
        return ToxicityModel(embeddings * 0, weights, bias)
    buckets, counts = array("i"), array("i")
    for word in known:
        parts = subwords(word)
        buckets.extend(parts)
        counts.append(len(parts))
    buckets, counts, numbers = (np.frombuffer(x, np.int32) for x in (buckets, counts, numbers))
    starts, sizes, owner = map(np.concatenate, (starts, sizes, owner))
    offsets = np.cumsum(counts) - counts
    lengths = np.diff(np.append(starts, len(numbers)))
    texts_at = np.searchsorted(owner, np.arange(len(used)))
    share = (1 / np.bincount(owner))[owner]
    speed = np.zeros_like(embeddings), np.zeros_like(weights)
    best = np.inf, embeddings, weights, bias
    for turn in range(turns):
        direction = weights[1] - weights[0]
        words = np.add.reduceat((embeddings @ direction)[buckets], offsets) / counts
        passages = np.add.reduceat(words[numbers], starts) / sizes
        top = np.maximum.reduceat(passages, texts_at)
        if turn >= turns // 6:
            share = (passages == top[owner]) / np.bincount(owner, passages == top[owner])[owner]
        chance = 1 / (1 + np.exp(-np.clip(np.bincount(owner, passages * share) + bias, -30, 30)))
        loss = -np.log(np.where(toxic == 1, chance, 1 - chance) + 1e-9)
        judged = loss[judges].mean() if judges.any() else loss.mean()
        if turn >= turns // 6 and judged < best[0]:
            best = judged, embeddings.copy(), weights.copy(), bias
        error = np.where(judges, 0, chance - toxic) / (~judges).sum()
        per_word = np.bincount(numbers, np.repeat(error[owner] * share / sizes, lengths), len(counts)) / counts
        per_bucket = np.bincount(buckets, np.repeat(per_word, counts), BUCKETS).astype(np.float32)
        pull = embeddings.T @ per_bucket
        gradients = np.outer(per_bucket, direction), np.stack([-pull, pull])
        for values, gradient, moving, length in zip((embeddings, weights), gradients, speed, STEPS, strict=True):
            moving *= 0.8
            moving -= length * gradient / (np.linalg.norm(gradient) + 1e-12) * min(1.0, 4 * float(np.abs(error).sum()))
            values += moving
        bias -= 1.0 * float(error.sum())
    return ToxicityModel(*best[1:])


def held_out(id_column: Column | str) -> Column:
    """Whether a document is kept from training: the fifth whose crc32 of the id divides by 5."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Train on at most ``sample`` labelled documents outside the held-out fifth.

    The sample is the same in every run: the documents with the smallest hash of their id.
    Rows without id, text or label are left out, and so are labels other than 0 and 1.
    """
    marks = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic"))
             .filter(F.col("toxic").isin(0, 1)).filter(~held_out("id"))
             .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample))
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("text IS NOT NULL")
            .join(F.broadcast(marks), "id").orderBy("id", "toxic", "text").toArrow())
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy())


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column | str) -> Column:
    """Score of a text column; null and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(value.as_py()) for value in texts], pa.float64())
    return score_texts(text)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for each document, and whether its label was kept from training."""
    docs = read_table(spark, folder, "documents")
    model = train_on_labels(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(spark, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
