"""Removal of passages that an earlier document already holds.

Seed and extend. A passage of ``LENGTH`` words always contains the winnowed anchor of
its place: the smallest hash among the ``SEED``-word sequences inside it. Anchors are a
fifth of all words, so comparing them first finds the few places where two documents can
agree at all. Only there is the match extended to both sides, to full passages, and each
passage is compared with the smallest document id that holds it. Overlapping passages
merge into maximal repeats when the covered words are cut out.

No pair of documents is ever formed: both comparisons are a minimum per key, combined
before the shuffle, and a join with one row per key, whose hot keys Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.tables import Steps, read_table, text_chunks

LENGTH = 13
SEED = 5
FACTORS = np.random.default_rng(13).integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hash_words(texts: list[list[bytes]]) -> np.ndarray:
    """64-bit hashes of the words of several texts, one after another."""
    count = sum(map(len, texts))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64, count)


def hash_sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for j in range(length):
        total += words[j:j + count] * FACTORS[j]
    total ^= total >> np.uint64(31)
    total *= FACTORS[-1]
    return total ^ (total >> np.uint64(29))


def split_words(column: pa.Array) -> list[list[bytes]]:
    """Words between ASCII white space; a null has none."""
    return [value.split() if value else [] for value in column.cast(pa.binary()).to_pylist()]


def _starts(texts: list[list[bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each text, and for every full passage its place and its text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes) - sizes
    full = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), full)
    place = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full) + first[owner]
    return first, place, owner


def _anchors(length: int, seed: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts = split_words(batch.column(1))
            first, place, owner = _starts(texts, length)
            if not len(place):
                continue
            seeds = hash_sequences(hash_words(texts), seed)
            nearest = sliding_window_view(seeds, length - seed + 1).argmin(axis=1)
            anchor = place + nearest[place]
            runs = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            yield pa.RecordBatch.from_arrays([
                pa.array(seeds[anchor[runs]].view(np.int64)),
                batch.column(0).take(pa.array(owner[runs])),
                pa.array((place[runs] - first[owner[runs]]).astype(np.int32)),
                pa.array(np.diff(np.r_[runs, len(anchor)]).astype(np.int32)),
            ], ["anchor", "id", "start", "passages"])
    return find


def _passages(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts = split_words(batch.column(1))
            first, place, owner = _starts(texts, length)
            if not len(place):
                continue
            wanted = np.zeros(len(place) + length * len(texts) + 1, bool)
            ends = np.append(first[1:], sum(map(len, texts)))
            for i, ranges in enumerate(batch.column(2)):
                begin = ranges.values.field("start").to_numpy() + first[i]
                until = np.minimum(begin + ranges.values.field("passages").to_numpy(), ends[i])
                for a, b in zip(begin.tolist(), until.tolist(), strict=True):
                    wanted[a:b] = True
            kept = wanted[place]
            place, owner = place[kept], owner[kept]
            yield pa.RecordBatch.from_arrays([
                pa.array(hash_sequences(hash_words(texts), length)[place].view(np.int64)),
                batch.column(0).take(pa.array(owner)),
                pa.array((place - first[owner]).astype(np.int32)),
            ], ["passage", "id", "start"])
    return find


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            kept, sizes, removed = [], [], []
            for words, starts in zip(split_words(batch.column(1)), batch.column(2), strict=True):
                sizes.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + length + 1, np.int32)
                    places = np.unique(starts.values.to_numpy())
                    places = places[places + length <= len(words)]
                    change[places] += 1
                    change[places + length] -= 1
                    stays = np.cumsum(change)[:len(words)] == 0
                    words = [word for word, stay in zip(words, stays.tolist(), strict=True) if stay]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ], ["id", "n_words", "n_removed", "text"])
    return cut


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Cut every word that lies in a passage an earlier document also has.

    Words stand between ASCII white space and are compared unchanged. A passage is
    ``length`` consecutive words. A word goes if any passage over it also starts in a
    document with a smaller id; all passages are judged on the input. Repeats inside one
    document stay.

    Returns one row per input row: ``id_column``, ``n_words``, ``n_removed`` and ``text``,
    the remaining words joined by one space.

    Null and empty texts have no words and give an empty text. A row without an id keeps
    all words and takes nothing from others. Rows that share an id count as one document.
    Texts shorter than ``length`` never change. Other columns are ignored, whatever their
    names. Passages are told apart by 64-bit hashes: among n candidate passages about
    n * n / 2**65 pairs agree by chance.
    """
    spark = docs.sparkSession
    steps = Steps(spark, "passages")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = texts.filter("id IS NOT NULL AND text IS NOT NULL")

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        return (rows.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                .filter("first_id < last_id").select(key, "first_id"))

    anchors = steps.store("anchors", known.mapInArrow(
        _anchors(length, seed), "anchor long, id long, start int, passages int"))
    seeds = steps.store("seeds", repeated(anchors, "anchor"))
    ranges = steps.store("ranges", anchors.join(seeds.select("anchor"), "anchor").groupBy("id").agg(
        F.collect_list(F.struct("start", "passages")).alias("ranges")))
    steps.drop("anchors", "seeds")

    passages = steps.store("passages", known.join(ranges, "id").select("id", "text", "ranges").mapInArrow(
        _passages(length), "passage long, id long, start int"))
    firsts = steps.store("firsts", repeated(passages, "passage"))
    repeats = steps.store("repeats", passages.join(firsts, "passage").filter("id > first_id")
                          .groupBy("id").agg(F.collect_list("start").alias("starts")))
    steps.drop("ranges", "passages", "firsts")

    return texts.join(repeats, "id", "left").select("id", "text", "starts").mapInArrow(
        _cut(length), "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_column)


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal leaves of each document, with a digest of the kept words."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
