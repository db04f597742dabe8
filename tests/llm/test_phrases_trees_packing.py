"""Phrase mining, conversation trees and packing against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from merchlake.llm import conversations, packing, phrases
from merchlake.llm.packing import TOKENIZER_FILE

DOCUMENTS = "doc_id long, lang string, text string, phrase string, n long, piece int, offset int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_documents() -> list[tuple[int, str | None, str | None]]:
    """Random texts in three languages, one of them unnamed, with fixed phrases, ties and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["É", "the", "THE", "don't", "a-b", "<|endoftext|>", "Σ", "é", "42nd"]
    docs: list[tuple[int, str | None, str | None]] = []
    for i in range(80):
        parts = []
        for _ in range(rng.randint(0, 60)):
            parts += rng.choice([["new", "york"], ["new", "york", "city"], rng.choices(words, k=2), [rng.choice(words)]])
            parts.append(rng.choice(["", "", ".", ", ", "\n", "\t", "  ", " ", "!?", ");"]))
        docs.append((i, ["en", "fr", None][i % 3], " ".join(parts)))
    long = " ".join(rng.choices(words, k=9000))
    return docs + [(90, "en", None), (91, "en", ""), (92, None, " .\n"), (93, "fr", long), (94, "fr", long), (94, "fr", long),
                   (95, "de", "one")]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(*row, "x", 1, 2, 3) for row in made_up_documents()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


def plain_collocations(min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, lang, text in made_up_documents():
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    out = []
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= min_count}
        rows = []
        for phrase, a in frequent.items():
            if any(len(other) > len(phrase) and phrase in (other[:2], other[1:]) and 2 * b >= a for other, b in frequent.items()):
                continue
            score, cut = min((1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        out += [(lang, i, text.decode(), -a, left, right, total, -score)
                for i, (score, a, text, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("min_count, top", [(10, 2000), (3, 20)])
def test_collocations_equal_a_plain_count(documents, min_count, top):
    rows = phrases.collocations(documents, min_count=min_count, top=top).collect()
    assert sorted(map(tuple, rows)) == plain_collocations(min_count, top)


def test_a_full_trie_changes_no_result(documents):
    rows = phrases.collocations(documents, trie_bits=128).collect()
    assert sorted(map(tuple, rows)) == plain_collocations(10, 2000)


def test_collocations_of_an_empty_table(documents):
    assert phrases.collocations(documents.filter("doc_id < 0")).count() == 0


def made_up_turns() -> list[tuple[int | None, int | None, str | None, str | None]]:
    """Invented chat turns: shared openings, copies, conversations of 50 turns and odd rows."""
    rng = random.Random(8)
    opening = [(rng.choice(["user", "assistant"]), f"text {i} é" * (i % 3)) for i in range(50)]
    turns = []
    for conv in range(60):
        kept = rng.choice([0, 1, 2, 7, 8, 9, 16, 17, 33, 50])
        own = [("user", f"own {rng.randint(0, 3)}") for _ in range(rng.randint(0, 3))]
        turns += [(conv, place, role, text) for place, (role, text) in enumerate(opening[:kept] + own)]
    turns += [(200, None, None, None), (200, 1, "user", "x"), (201, 0, "", ""), (201, 5, "user", "x"), (202, 0, "user", "x"),
              (202, 0, "user", "x"), (None, 0, "user", "x"), (203, 0, "ab", "c"), (204, 0, "a", "bc")]
    rng.shuffle(turns)
    return turns


def plain_tree(turns: list[tuple], turnless: list[int]) -> list[tuple]:
    texts: dict[int, list] = {conv: [] for conv in turnless}
    for conv, turn, role, text in sorted(turns, key=lambda row: (row[1] is not None, row[1] or 0)):
        if conv is not None:
            texts.setdefault(conv, []).append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(texts):
        path = tuple(texts[conv])
        ends[path].append(str(conv))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = Counter(), Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        leaves[path] += not children[path]
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return sorted((members[path][0], len(path), members[path[:-1]][0] if path else -1, len(members[path]), children[path],
                   leaves[path], saved[path], hashlib.sha256(",".join(ends[path]).encode()).hexdigest()) for path in members)


@pytest.mark.parametrize("span", [10_000, 2])
def test_conversation_tree_equals_a_plain_tree(spark, monkeypatch, span):
    monkeypatch.setattr(conversations, "SPAN", span)
    rows = [(*row, 1, "x") for row in made_up_turns()]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node string")
    named = spark.createDataFrame([(conv,) for conv in (5, 200, 300, 301, None)], "conv_id long")
    got = conversations.shared_openings_report(turns, named.unionByName(turns.select("conv_id"))).fillna(-1).collect()
    assert sorted(map(tuple, got)) == plain_tree(made_up_turns(), [300, 301])


def test_conversation_tree_of_an_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.shared_openings_report(turns).count() == 0


def test_token_pieces_equal_the_tokenizer(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    expected = Counter()
    for doc, _, text in made_up_documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.update((doc, i // 300, i, tuple(ids[i:i + 300])) for i in range(0, len(ids), 300))
    rows = packing.token_pieces(documents, capacity=300).collect()
    assert Counter((row["doc_id"], row["piece"], row["start"], tuple(np.frombuffer(row["ids"], "<u4").tolist()))
                   for row in rows) == expected


def test_words_are_encoded_alone_as_in_their_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    letters = ["a", "Z", "9", ".", ",", ";", "!", "'s", "'", "'ll", " ", "\n", "\t", " ", " ", "́", "İ", "Σ", "ß", "»",
               "<|endoftext|>", "<|", ";", "ᄀ", "ᅡ", "語", "٣", "\x1c", "\x85", "​", "😀", "\x00", "\r"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(3000)]
    tokens, bounds = packing._encode_texts(encoder, pa.array(texts))
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert tokens[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0], repr(text)


def test_packed_sequences_have_no_gap_and_are_few(documents):
    capacity = 100
    pieces = packing.token_pieces(documents, capacity=capacity).selectExpr(
        "doc_id", "piece", "octet_length(ids) div 4 AS length", "1 AS sequence_id", "map(1, 2) AS offset")
    rows = packing.pack(pieces, capacity).collect()
    assert Counter((row["doc_id"], row["piece"]) for row in rows) == Counter((r["doc_id"], r["piece"]) for r in pieces.collect())
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity

    room: list[int] = []
    for length in sorted((row["length"] for row in rows), reverse=True):
        best = min((left for left in room if left >= length), default=capacity)
        if best in room:
            room.remove(best)
        room.append(best - length)
    assert len(sequences) == len(room)


def test_packing_an_empty_table(documents):
    assert packing.pack(packing.token_pieces(documents.filter("doc_id < 0")).selectExpr("doc_id", "2L AS length")).count() == 0
