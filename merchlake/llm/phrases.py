"""Phrases whose words occur together more often than apart.

Phrases are counted level by level: first words, then pairs, then triples. A phrase can only
be frequent if all shorter phrases inside it are, so each level reads the texts with a trie of
the frequent phrases found so far and counts nothing else. Numpy moves the states of all text
positions down the trie at once, one word a step; the states that arrive are counted in each
shard of texts and Spark sums the shards.

The number of frequent phrases grows with the corpus, so a trie that lists them all can't be
broadcast. The trie here is an array of ``TRIE_BITS`` bits: a node's number is mixed from its
parent's number and the next word, and its bit says whether the node exists. Its size never
changes. Two nodes can share a bit; then a rare phrase is counted in vain, but no frequent one
is missed. Counts are kept by the phrase itself and are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.tables import Steps, read_table, text_chunks
from merchlake.llm.words import before, byte_table, text_bytes, word_array
from merchlake.operators.topk import top_k_per_group

#: Size of the broadcast trie: 16 MB, whatever the corpus.
TRIE_BITS = 1 << 27
#: Characters of text that a task holds as arrays at once.
CHUNK = 2_000_000
BLANKS = byte_table(" \t")
BREAKS = byte_table(".,;:!?\n\x0b\x0c\r")
#: Each byte with A-Z in lower case.
LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)

PHRASES = "lang string, phrase string, n long"


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(word) for word in words.to_pylist()), np.uint64, len(words))


def _step(nodes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers of the nodes that lie one word below ``nodes``."""
    mixed = (nodes ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _bit(nodes: np.ndarray, trie_bits: int) -> np.ndarray:
    """Places of ``nodes`` in a trie of ``trie_bits`` bits, a power of two."""
    return nodes >> np.uint64(65 - trie_bits.bit_length())


def _exists(trie: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Whether the bits of ``nodes`` are set."""
    places = _bit(nodes, 64 * len(trie))
    return (trie[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_phrases(length: int, trie: Callable[[], np.ndarray | None]) -> Callable:
    """A function that counts the phrases of ``length`` words in batches of (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = trie()
        for batch in text_chunks(batches, CHUNK):
            langs = batch.column(0).dictionary_encode()
            data, bounds = text_bytes(batch.column(1))
            data = LOWER[data]
            breaks = BREAKS[data]
            inside = ~(BLANKS[data] | breaks)
            first = inside & ~before(inside, bounds)
            words = word_array(data, inside, first).dictionary_encode()
            starts = np.flatnonzero(first)
            if len(starts) < length:
                continue
            codes = words.indices.to_numpy().astype(np.int64)
            rows = np.searchsorted(bounds, starts, "right") - 1
            lang = langs.indices.to_numpy().astype(np.int64)[rows]
            pieces = np.searchsorted(np.sort(np.concatenate([np.flatnonzero(breaks), bounds])), starts, "right")

            alive = np.ones(len(starts), bool)
            if length > 1:
                hashes = _hashes(words.dictionary)[codes]
                nodes = _hashes(langs.dictionary.cast(pa.binary()))[lang]
            for depth in range(1, length):
                size = len(starts) - depth + 1
                nodes = _step(nodes[:size], hashes[depth - 1:])
                alive = alive[:size] & _exists(bits, nodes)
                alive = alive[:-1] & alive[1:] & (pieces[depth:] == pieces[:-depth])

            places = np.flatnonzero(alive)
            states = lang[places]
            for depth in range(length):
                keys = states * len(words.dictionary) + codes[places + depth]
                _, one, states, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            if len(places):
                found = places[one]
                parts = [words.dictionary.take(pa.array(codes[found + depth])) for depth in range(length)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang[found])).cast(pa.string()),
                     phrases.cast(pa.binary()).cast(pa.string()), pa.array(counts.astype(np.int64))],
                    ["lang", "phrase", "n"])
    return count


def _trie_words(length: int, trie_bits: int) -> Callable:
    """A function that turns phrases of ``length`` words into words of the trie's array."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = _hashes(batch.column(0).cast(pa.binary()))
            words = _hashes(pc.split_pattern(batch.column(1), " ").flatten().cast(pa.binary())).reshape(-1, length)
            for depth in range(length):
                nodes = _step(nodes, words[:, depth])
            places = _bit(nodes, trie_bits)
            masks = (np.uint64(1) << (places & np.uint64(63))).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array(masks)], ["place", "mask"])
    return place


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, lang_column: str = "lang",
                     text_column: str = "text", trie_bits: int = TRIE_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    Returns two tables: (lang, phrase, n, words) with the count of each phrase and its number
    of words, and (lang, n) with the number of all words of each language, rare ones included.
    """
    spark = docs.sparkSession
    steps = Steps(spark, "phrases")
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    trie = np.zeros(trie_bits // 64, np.uint64)
    levels, totals, sent = [], None, None
    for length in range(1, max_words + 1):
        bits = (lambda: None) if sent is None else (lambda shared=sent: shared.value)
        counted = texts.mapInArrow(_count_phrases(length, bits), PHRASES).groupBy("lang", "phrase").agg(
            F.sum("n").alias("n"))
        if length == 1:
            counted = steps.store("words", counted)
            totals = steps.store("totals", counted.groupBy("lang").agg(F.sum("n").alias("n")))
        level = steps.store(f"frequent-{length}", counted.filter(F.col("n") >= min_count))
        levels.append(level.withColumn("words", F.lit(length)))
        if length < max_words:
            added = level.mapInArrow(_trie_words(length, trie_bits), "place long, mask long").groupBy("place").agg(
                F.bit_or("mask").alias("mask")).toArrow()
            trie[added["place"].to_numpy()] |= added["mask"].to_numpy().view(np.uint64)
            if sent is not None:
                sent.unpersist()
            sent = spark.sparkContext.broadcast(trie)
    steps.drop("words")
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, totals


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, inside_percent: int = 50,
                 top: int = 2000, lang_column: str = "lang", text_column: str = "text",
                 trie_bits: int = TRIE_BITS) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words hold together.

    A phrase cut into two parts scores floor(1000000 * a * a / (l * r)), where a, l and r count
    the phrase, its left and its right part; its weakest cut counts, the leftmost on a tie. A
    phrase is left out if a longer frequent phrase holds it in ``inside_percent`` of a or more.
    Equal scores are ordered by a, then by the phrase.

    Letters A-Z are lower-cased. Phrases end at ``.,;:!?`` and line ends and don't cross them.
    Texts without a language belong to ``und``; null and empty texts have no words. Repeated
    rows count each time. Other columns are ignored. Returns lang, rank, phrase, a, l, r, n
    (all words of the language) and score; an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, max_words, min_count, lang_column, text_column, trie_bits)
    counts = phrases.select("lang", "phrase", "n")
    long = phrases.filter("words > 1").select(
        "lang", "phrase", F.col("n").alias("a"), "words", F.split("phrase", " ").alias("parts"))

    cuts = long.select("lang", "phrase", "a", "words", "parts", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    halves = cuts.select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("parts", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("right"))
    scored = (halves.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("(1000000BD * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0))) "
                   "div (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w"))

    within = long.filter("words > 2").select("lang", "a", F.explode(F.expr(
        """flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
           i -> array_join(slice(parts, i, size), ' '))))""")).alias("phrase"))
    longest = within.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    kept = weakest.join(longest, ["lang", "phrase"], "left").filter(
        F.col("held").isNull() | (100 * F.col("held") < inside_percent * F.col("a")))
    ranked = top_k_per_group(
        kept.select("lang", "phrase", "a", "w.l", "w.r", "w.score"), ["lang"],
        [F.desc("score"), F.desc("a"), F.asc("phrase")], top, salt_col="phrase")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              "n", "score")


def collocations_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
