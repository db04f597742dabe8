"""The corpus pipeline from documents to token ids, on small tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from merchlake.llm.bpe import SparkTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stored(spark, folder: str, texts: dict[int, str | None], more: list[tuple[int | None, str]] = ()) -> str:
    rows = [(i, text, "en", "web", len(text or "")) for i, text in [*texts.items(), *more]]
    tables = {"documents": (rows, SCHEMA), "labels": ([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int"),
              "benchmark": ([("q1", " ".join(f"q{i}" for i in range(14)))] if texts else [], "item_id string, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_copies_and_benchmark_passages_go_and_the_rest_stays(spark, scratch):
    rng = random.Random(3)
    texts: dict[int, str | None] = {i: " ".join(rng.choices([f"w{j}" for j in range(500)], k=80)) for i in range(8)}
    texts |= {20: texts[2], 21: texts[2], 22: "before " + " ".join(f"Q{i}" for i in range(12)) + " after", 23: None, 24: ""}
    tokens = {row.doc_id: row for row in corpus_pipeline.run(spark, stored(spark, scratch, texts)).collect()}
    assert set(tokens) == {*range(8), 23}
    assert all(row.round_trip for row in tokens.values())
    assert tokens[23].n_tokens == 0 < tokens[0].n_tokens


def test_empty_tables_give_no_tokens(spark, scratch):
    assert corpus_pipeline.run(spark, stored(spark, scratch, {})).isEmpty()


def test_rows_are_removed_by_themselves_where_ids_repeat_or_are_missing(spark, scratch):
    rng = random.Random(4)
    a, b, c, d, e = (" ".join(rng.choices([f"w{j}" for j in range(500)], k=80)) for _ in range(5))
    leak = " ".join(f"q{i}" for i in range(14))
    more = [(5, a), (5, b), (7, c), (7, c), (None, a), (None, d), (None, d), (9, e), (9, leak), (None, leak)]
    tokens = corpus_pipeline.run(spark, stored(spark, scratch, {1: a}, more))
    kept = sorted((row.doc_id or 0, row.n_tokens) for row in tokens.collect())
    sizes = {text: SparkTokenizer(spark).encoder.value.encode(text) for text in (a, b, c, d, e)}
    assert kept == sorted((i, len(sizes[text]) // 4) for i, text in [(1, a), (5, b), (7, c), (0, d), (9, e)])
