"""Choice of documents that resemble a target, by the difference of two cross-entropies.

Two word models are counted over the whole corpus: one from the target's documents, one from
all others. Both predict a word from the one before it and share one vocabulary, every word of
the corpus. The models are matched: they have the same order and smoothing, and the larger
one's counts are scaled to the total of the smaller one, so that neither finds rare words
cheaper just for having seen more text. A document is scored by counts without its own words;
with them, each document would resemble the model that it is part of.

The counts grow with the corpus, so no task holds them all. Documents are dealt into portions.
A portion sends its distinct words and word pairs, sorted by hash, with their counts; tasks that
each own a range of hashes add them up and answer in the same order. The portion finds its
entries again by sorting its words once more, so the answers need no keys.

A document's score is the mean difference of the two losses over its words and its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.tables import Steps, read_table

#: Letters of scripts without spaces between words: Thai to Myanmar, Khmer, kana, Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: A word, one letter of an unspaced script, or one sign.
WORD = re.compile(rf"[^\W{UNSPACED}]+|\S")
#: Stands before the first word of a text and after its last.
EDGE = np.zeros(1, np.uint64)
#: Weight of the next shorter context, in observations.
PRIOR = 4.0
#: Characters of text in one portion.
PORTION = 4_000_000
TARGET, ANSWER, TEXT = range(3)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it."""
    before = np.r_[EDGE, words[:-1]]
    mixed = (before ^ (before >> np.uint64(32))) * np.uint64(0x9E3779B185EBCA87) + words
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(32))


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight together: sorted hashes and small counts then compress well."""
    return values.reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).reshape(-1)


def _groups(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, pa.Table]]:
    """Neighbouring rows with equal values in ``names``."""
    key, rows = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(name).to_numpy() for name in names])
        starts = np.flatnonzero(np.r_[True, (values[:, 1:] != values[:, :-1]).any(axis=0)]).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            found = tuple(values[:, start].tolist())
            if rows and found != key:
                yield key, pa.Table.from_batches(rows)
                rows = []
            key = found
            rows.append(batch.slice(start, end - start))
    if rows:
        yield key, pa.Table.from_batches(rows)


def _read_texts(portion: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Texts of a portion, whether each is a target, its number of words and edges, and their hashes."""
    texts = portion.filter(pc.equal(portion["kind"], TEXT))
    targets = portion.filter(pc.equal(portion["kind"], TARGET))["id"].combine_chunks()
    sizes, parts = np.zeros(len(texts), np.int64), [EDGE[:0]]
    for i, text in enumerate(texts["text"]):
        words = WORD.findall(text.as_py() or "")
        if words:
            sizes[i] = len(words) + 1
            parts += np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), EDGE
    marked = pc.is_in(texts["id"], value_set=targets).to_numpy().astype(np.int64)
    return texts, marked, sizes, np.concatenate(parts)


def _count(slices: int):
    """Counts of each portion's distinct words (level 0) and pairs (level 1), cut by ranges of hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (portion,), rows in _groups(batches, "portion"):
            _, marked, sizes, words = _read_texts(rows)
            side = np.repeat(marked, sizes)
            for level, grams in enumerate((words, _pairs(words)) if len(words) else ()):
                seen, place = np.unique(grams, return_inverse=True)
                times = np.bincount(place * 2 + side, minlength=2 * len(seen)).reshape(-1, 2)
                owner = ((seen >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(owner, np.arange(slices + 1)).tolist()
                filled = [i for i in range(slices) if cuts[i] < cuts[i + 1]]
                yield pa.RecordBatch.from_pydict({
                    "portion": pa.array([portion] * len(filled), pa.int64()),
                    "place": pa.array([level * slices + i for i in filled], pa.int64()),
                    "grams": pa.array([_packed(seen[cuts[i]:cuts[i + 1]]) for i in filled], pa.binary()),
                    "times": pa.array([_packed(times[cuts[i]:cuts[i + 1]]) for i in filled], pa.binary())})
    return count


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each portion with the counts of the whole corpus; the first answer tells the range's totals."""
    for (place,), rows in _groups(batches, "place"):
        grams = [_unpacked(data.as_py(), np.uint64) for data in rows["grams"]]
        times = np.concatenate([_unpacked(data.as_py(), np.int64).reshape(-1, 2) for data in rows["times"]])
        seen, at = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.stack([np.bincount(at, side, len(seen)) for side in times.T], axis=1).astype(np.int64)
        answers = np.split(totals[at], np.cumsum([len(part) for part in grams])[:-1])
        rest = [0] * (len(grams) - 1)
        yield pa.RecordBatch.from_pydict({
            "portion": rows["portion"].combine_chunks(), "place": pa.array([place] * len(grams), pa.int64()),
            "times": pa.array([_packed(part) for part in answers], pa.binary()),
            "distinct": pa.array([len(seen), *rest], pa.int64()),
            "background": pa.array([int(totals[:, 0].sum()), *rest], pa.int64()),
            "target": pa.array([int(totals[:, 1].sum()), *rest], pa.int64())})


def _losses(marked: np.ndarray, sizes: np.ndarray, words: np.ndarray, answers: np.ndarray, vocabulary: int,
            totals: np.ndarray) -> np.ndarray:
    """Mean loss in nats of each text under the background and the target model."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts, start = [], 0
    for grams in (words, _pairs(words)):
        seen, place = np.unique(grams, return_inverse=True)
        _, at, own = np.unique(owner * len(seen) + place, return_inverse=True, return_counts=True)
        others = answers[start:start + len(seen)][place]
        others[np.arange(len(words)), marked[owner]] -= own[at]
        counts.append(others)
        start += len(seen)
    before = np.arange(len(words)) - 1
    filled = sizes > 0
    before[(np.cumsum(sizes) - sizes)[filled]] = np.cumsum(sizes)[filled] - 1
    losses = []
    for side, scale in enumerate(np.maximum(totals, 1).min() / np.maximum(totals, 1)):
        word, pair = (level[:, side] * scale for level in counts)
        seen = (totals[side] - np.where(marked == side, sizes, 0)) * scale
        chance = (word + 1) / (seen[owner] + vocabulary)
        chance = (pair + PRIOR * chance) / (word[before] + PRIOR)
        losses.append(np.bincount(owner, -np.log(chance), len(sizes)) / np.maximum(sizes, 1))
    return np.stack(losses)


def score_against_target(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Cross-entropy of each document under a target and a background model.

    ``target_ids`` names the target's documents in ``id_column``; the background is all other
    documents. Counts cover every word of every document. Words are runs of letters, digits
    and underscores as written; signs, and letters of scripts without spaces, count one by one.

    Returns one row per input row: ``id_column``, ``n_characters``, ``target_loss`` and
    ``background_loss`` in nats per word, and ``difference``, the first minus the second: the
    lower, the more a document resembles the target.

    Null and empty texts have zero characters and zero losses; texts of white space have zero
    losses. Rows without an id belong to the background. Repeated target ids count once.
    Without any target, the target model is uniform. Other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "language-model")
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    portions = (texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) // PORTION + 1
    targets = target_ids.select(F.col(id_column).cast(kind).alias("id")).filter("id IS NOT NULL").distinct()
    # A target id and its documents meet in one portion; rows without an id are spread by text.
    dealt = F.pmod(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), F.lit(portions))
    rows = (texts.withColumn("kind", F.lit(TEXT)).unionByName(targets.withColumn("kind", F.lit(TARGET)), True)
            .withColumn("portion", dealt).withColumn("place", F.lit(0).cast("long")))

    counted = (rows.repartition("portion").sortWithinPartitions("portion")
               .mapInArrow(_count(portions), "portion long, place long, grams binary, times binary"))
    answers = steps.store("counts", counted.repartition("place").sortWithinPartitions("place").mapInArrow(
        _add_up, "portion long, place long, times binary, distinct long, background long, target long"))
    known = answers.filter(F.col("place") < portions).agg(*map(F.sum, ("distinct", "background", "target"))).first()
    vocabulary, totals = known[0] or 1, np.array([known[1] or 0, known[2] or 0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, portion in _groups(batches, "portion"):
            texts, marked, sizes, words = _read_texts(portion)
            told = portion.filter(pc.equal(portion["kind"], ANSWER))["times"]
            counts = np.concatenate([np.zeros((0, 2), np.int64),
                                     *(_unpacked(data.as_py(), np.int64).reshape(-1, 2) for data in told)])
            background, target = _losses(marked, sizes, words, counts, vocabulary, totals)
            yield from pa.table({
                "id": texts["id"], "n_characters": pc.utf8_length(texts["text"]).fill_null(0).cast(pa.int64()),
                "target_loss": target, "background_loss": background, "difference": target - background,
            }).combine_chunks().to_batches()

    told = answers.select("portion", "place", "times").withColumn("kind", F.lit(ANSWER))
    return (rows.unionByName(told, True).repartition("portion").sortWithinPartitions("portion", "kind", "place")
            .mapInArrow(score, f"id {kind}, n_characters long, target_loss double, background_loss double, "
                               "difference double").withColumnRenamed("id", id_column))


def quality_resemblance_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles those labelled as good."""
    good = read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    return score_against_target(read_table(spark, folder, "documents"), good)
