"""Preparation of a training corpus: from landed documents to token ids.

Each stage takes the documents that the stage before kept, stored as Parquet, and returns
those it keeps. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.bpe import SparkTokenizer
from merchlake.llm.contamination import find_benchmark_passages
from merchlake.llm.lines import remove_repeated_lines
from merchlake.llm.simhash import link_near_duplicates
from merchlake.llm.tables import Steps, read_table
from merchlake.llm.toxicity import toxicity, train_on_labels


#: Number of a row within a stage; ids can repeat or be missing.
ROW = "_stage_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, stored so that a repeated task numbers them alike."""
    return Steps(docs.sparkSession, "rows").store("rows", docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Numbered documents but for the rows in ``gone``, without their numbers.

    The numbers are stored first: Spark then knows their size, and while they are few it sends
    them to the texts instead of shuffling every text.
    """
    gone = Steps(docs.sparkSession, "removed").store("rows", gone.select(ROW))
    return docs.join(gone, ROW, "left_anti").drop(ROW)


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic; the classifier learns from the landed labels."""
    model = train_on_labels(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity(spark, model, docs["text"]) < 0.5)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without blocks of lines that occurred before; ``n_chars`` follows the text."""
    kept = remove_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id come last, and of rows with equal ids one stays.
    """
    rows = _numbered(docs)
    groups = Steps(spark, "groups").store("groups", link_near_duplicates(rows, id_column=ROW).join(
        rows.select(ROW, F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW).alias("order")), ROW))
    kept = groups.groupBy("component_id").agg(F.min("order").alias("first"))
    return _without(rows, groups.join(kept, "component_id").filter(F.col(f"first.{ROW}") != F.col(ROW)))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of words with the benchmark."""
    rows = _numbered(docs)
    found = find_benchmark_passages(rows, read_table(spark, sf_dir, "benchmark"), id_column=ROW)
    return _without(rows, found.filter("n_hit > 0"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers, and their number.

    ``round_trip`` tells whether decoding the ids gives the text back.
    """
    tokenizer = SparkTokenizer(spark)
    encoded = docs.select("doc_id", "lang", "source", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
                          tokenizer.round_trip("text").alias("both"))
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
        F.col("both.ids").alias("token_ids"), (F.sha2("both.decoded", 256) == F.col("digest")).alias("round_trip"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("simhash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("byte-level bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage."""
    steps = Steps(spark, "corpus")
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = steps.store(name.replace(" ", "-"), stage(spark, docs, sf_dir))
        if before:
            steps.drop(before)
        before = name.replace(" ", "-")
    return docs
