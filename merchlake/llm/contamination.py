"""Benchmark passages inside training documents.

Winnowing: of every ``SPAN`` consecutive words, the smallest hash among the sequences of
``GRAM`` words inside is kept as a fingerprint. Two texts that share a span share its
smallest hash, so every shared span is found through one of the few fingerprints that
documents and benchmark have in common. Only documents with such a hit are read word by
word: the hit is extended to all places where a whole window of a benchmark item occurs.

Everything is a built-in expression. Documents without a hit are never shuffled, and the
benchmark is broadcast only where Spark finds its stored size below its own limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.tables import Steps, read_table

SPAN = 10
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(text, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _hash(words: str, start: str, length: int, *seed: str) -> str:
    """SQL for the hash of ``length`` entries of the array column ``words`` from ``start`` on."""
    return f"xxhash64({', '.join([*seed, *(f'{words}[{start} + {j}]' for j in range(length))])})"


def _fingerprints(table: DataFrame, span: int, gram: int, short: list[int]) -> DataFrame:
    """Distinct fingerprints per row of (id, words), with one per sequence of each short length."""
    hashed = table.withColumn("grams", F.expr(
        f"if(size(words) >= {span}, transform(sequence(0, size(words) - {gram}), i -> "
        f"{_hash('words', 'i', gram)}), array())"))
    within = ", ".join(f"grams[i + {j}]" for j in range(span - gram + 1))
    least = (f"if(size(words) >= {span}, transform(sequence(0, size(words) - {span}), "
             f"i -> least({within})), array())")
    whole = [f"if(size(words) >= {n}, transform(sequence(0, size(words) - {n}), i -> "
             f"{_hash('words', 'i', n)}), array())" for n in short]
    return hashed.select("id", F.explode(F.expr(f"array_distinct(concat({', '.join([least, *whole])}))"))
                         .alias("fingerprint"))


def _windows(table: DataFrame, lengths: list[int]) -> DataFrame:
    """Each window of the given lengths by place, under a 128-bit hash."""
    parts = [f"if(size(words) >= {n}, transform(sequence(0, size(words) - {n}), i -> struct("
             f"i AS start, {n} AS length, {_hash('words', 'i', n)} AS a, {_hash('words', 'i', n, '1')} AS b)), "
             "array())" for n in lengths]
    return table.select("id", F.inline(F.expr(f"concat({', '.join(parts)})")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                            text_column: str = "text", item_column: str = "item_id",
                            item_text_column: str = "text", span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Only A-Z are lower-cased; words consist of digits, letters a-z and all characters
    beyond ASCII. A window is ``span`` consecutive words of an item; an item with fewer
    words, but not none, is one window.

    Returns one row per input row: ``id_column``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``items`` (ids of the items found, sorted as strings).

    Null and empty texts have no words and hit nothing. Each row is searched by itself, also
    where rows share an id or have none. An item without an id marks words but isn't listed; repeated items count once. An empty benchmark leaves
    every document clean. Other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "contamination")
    # Rows are told apart by id and text: rows equal in both have the same hits.
    text = F.coalesce(text_column, F.lit(""))
    texts = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("a"),
                                 F.xxhash64(F.lit(1), text).alias("b")).alias("id"), text.alias("text"))
    asked = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text"))

    def exact(table: DataFrame) -> DataFrame:
        return table.select("id", _words(F.translate("text", UPPER, LOWER)).alias("words"))

    def loose(table: DataFrame) -> DataFrame:
        # lower() is fast and joins no fewer texts than lower-casing A-Z does, once the only
        # letter is gone whose small form depends on what follows it.
        return table.select("id", _words(F.lower(F.replace("text", F.lit("\u03a3"), F.lit("\u03c3")))).alias("words"))

    items = steps.store("items", exact(asked).filter("size(words) > 0"))
    short = sorted(row[0] for row in items.filter(F.size("words") < span).select(F.size("words")).distinct().collect())
    long_items = _windows(items.filter(F.size("words") >= span), [span])
    windows = long_items
    for n in short:
        windows = windows.union(_windows(items.filter(F.size("words") == n), [n]))
    windows = steps.store("windows", windows.groupBy("a", "b", "length").agg(F.collect_set("id").alias("items")))

    marks = _fingerprints(loose(asked).filter(F.size("words") >= span), span, gram, [])
    for n in short:
        marks = marks.union(_fingerprints(loose(asked).filter(F.size("words") == n), span, gram, [n]))
    marks = steps.store("fingerprints", marks.select("fingerprint").distinct())

    seen = steps.store("seen", _fingerprints(loose(texts), span, gram, short)
                       .join(marks, "fingerprint", "left_semi").select("id").distinct())
    places = steps.store("places", _windows(exact(texts.join(seen, "id", "left_semi")), [span, *short])
                         .join(windows, ["a", "b", "length"]).select("id", "start", "length", "items"))
    covered = """aggregate(array_sort(places), struct(0 AS until, 0L AS n), (done, at) -> struct(
        greatest(done.until, at.start + at.length) AS until,
        done.n + greatest(0, at.start + at.length - greatest(done.until, at.start)) AS n), done -> done.n)"""
    found = (places.groupBy("id").agg(F.collect_set(F.struct("start", "length")).alias("places"),
                                      F.collect_set("items").alias("items"))
             .select("id", F.expr(covered).alias("n_hit"),
                     F.expr("array_sort(transform(array_distinct(flatten(items)), x -> string(x)))").alias("items")))
    return (texts.select("id", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
            .join(found, "id", "left")
            .select(F.col("id.id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items it repeats."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
