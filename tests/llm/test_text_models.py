"""Tokenizer round trips and models trained on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from merchlake.llm import bpe, language_model, secrets, toxicity


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices(["ba", "ke", "lo", "mi", "ru", "sta"], k=rng.randint(1, 4))) for _ in range(count))


def test_encoding_equals_the_public_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rng = random.Random(1)
    parts = ["the", "ing", " ", "  ", "\n", "é", "'s", "12", "日本", "🙂", "HE", "_", " ", "<|endoftext|>", "=" * 40]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)] + [None, "", "x" * 50_000]
    tokenizer = bpe.SparkTokenizer(spark, path)
    rows = (spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
            .withColumn("both", tokenizer.round_trip("text")).withColumn("again", tokenizer.decode("both.ids")).collect())
    for row in rows:
        text = texts[row["i"]] or ""
        assert np.frombuffer(row["both"]["ids"], "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(row["both"]["decoded"]) == bytes(row["again"]) == text.encode()


def test_toxicity_model_finds_unseen_spellings_and_leaves_clean_texts():
    rng = random.Random(2)
    # Made-up insults; the last spelling occurs in no training text.
    texts, marks = [], []
    for i in range(400):
        text = words(rng, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randint(0, len(text)), rng.choice(["grumpface", "Grumpfaces!", "snotnozzle"]))
        texts.append(" ".join(text))
        marks.append(int(i % 4 == 0))
    model = toxicity.train(texts[:300], np.array(marks[:300]))
    right = [(model.score(text) >= 0.5) == bool(mark) for text, mark in zip(texts[300:], marks[300:], strict=True)]
    assert np.mean(right) > 0.95
    assert model.score(words(rng, 20) + " grumpfaaces snotnozzles") > model.score(words(rng, 22))
    assert all(model.score(text) < 0.5 for text in (None, "", "?!", "ba"))
    assert toxicity.train([], np.zeros(0)).score("ba") < 0.5


def test_secret_patterns_and_network(spark):
    rng = random.Random(3)
    key = lambda size: "".join(rng.choices("0123456789abcdef", k=size))  # made-up keys
    rows = [(i, f"{words(rng, 20)} token = \"{key(32)}\" {words(rng, 5)} order-{rng.randint(10**11, 10**12)}")
            for i in range(120)]
    rows += [(500, "API-key apikey:'abc' password=abcdefé secret = a.b/c=1"), (501, None), (502, ""),
             (503, "🙂 AKIA" + "A1" * 8), (503, "🙂 AKIA" + "A1" * 8), (504, "token=a token=pass:secret1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    found = {row["doc_id"]: [tuple(span) for span in row["spans"]] for row in secrets.find_secrets(docs).collect()}
    assert len(found) == len({i for i, _ in rows})
    assert found[500] == [(0, 21, 36), (0, 38, 54)]
    assert found[501] == found[502] == found[504] == []
    assert found[503] == [(1, 2, 22)]
    assert all([span[0] for span in found[i]][:2] == [0, 2] for i in range(120))
    network = secrets.train_network(*zip(*(
        (secrets.shown_context(text, start, end), secret) for _, text in rows[:120]
        for start, end, secret in [(text.index('"') + 1, text.index('"') + 33, True),
                                   (text.index("order-"), len(text), False)]), strict=True))
    fresh = f"see {key(32)} here", f"see order-{rng.randint(10**11, 10**12)} here"
    chances = network.probability([secrets.shown_context(text, 4, len(text) - 5) for text in fresh])
    assert chances[0] > 0.5 > chances[1] and network.threshold > chances[1]


def test_language_model_prefers_texts_like_its_target(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 40) if i % 2 else words(rng, 40).upper()[::-1]) for i in range(200)]
    rows += [(900, None), (901, ""), (None, "ba"), (902, "ba"), (902, "ba"), (903, "日本 " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("target", F.lit("clash"))
    good = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(1,), (None,)], "doc_id long")
    scored = language_model.score_against_target(docs, good).collect()
    assert len(scored) == len(rows)
    score = {row["doc_id"]: row for row in scored}
    unseen = range(100, 200)
    assert max(score[i]["difference"] for i in unseen if i % 2) < min(score[i]["difference"] for i in unseen if not i % 2)
    assert score[900]["n_characters"] == 0 and score[901]["difference"] == 0
    uniform = language_model.score_against_target(docs, good.limit(0)).collect()
    assert len({round(row["target_loss"], 3) for row in uniform if row["n_characters"]}) == 1


def test_language_models_equal_plain_counts_of_every_word(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PORTION", 2000)
    rng = random.Random(6)
    # Made-up texts over far more letters than a small table of frequent ones could hold.
    letters = [chr(0x4E00 + i) for i in range(900)]
    texts = {i: "".join(rng.choices(letters[:450] if i % 2 else letters[450:], k=60)) + " " + words(rng, 20)
             for i in range(120)}
    good = set(range(1, 60, 2))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    rows = language_model.score_against_target(docs, spark.createDataFrame([(i,) for i in good], "doc_id long")).collect()
    split = {i: ["", *[*text[:60]], *text[60:].split(), ""] for i, text in texts.items()}
    sides = [[i for i in texts if (i in good) == side] for side in (False, True)]
    totals = [sum(len(split[i]) - 1 for i in side) for side in sides]
    vocabulary = len({word for text in split.values() for word in text})
    assert len(rows) == len(texts)
    for row in rows:
        text = split[row["doc_id"]]
        for side, total, name in zip(sides, totals, ("background_loss", "target_loss"), strict=True):
            others, scale = [split[i] for i in side if i != row["doc_id"]], min(totals) / total
            single = Counter(word for other in others for word in other[1:])
            pair = Counter(both for other in others for both in zip(other, other[1:], strict=False))
            loss = 0.0
            for a, b in zip(text, text[1:], strict=False):
                chance = (single[b] * scale + 1) / (sum(single.values()) * scale + vocabulary)
                loss -= np.log((pair[a, b] * scale + 4 * chance) / (single[a] * scale + 4))
            assert abs(row[name] - loss / (len(text) - 1)) < 1e-9
    score = {row["doc_id"]: row["difference"] for row in rows}
    assert max(score[i] for i in range(61, 120, 2)) < min(score[i] for i in range(60, 120, 2))


def test_long_batches_are_encoded_in_pieces():
    encoder = bpe.BytePairEncoder({bytes([i]): i for i in range(256)})
    texts = ["ab " * 200_000, None, "", "é " * 200_000, "cd " * 300_000]
    pieces = list(bpe.both_ways(encoder, iter([pa.array(texts)])))
    assert len(pieces) > 1
    assert [row["decoded"].decode() for piece in pieces for row in piece.to_pylist()] == [text or "" for text in texts]
