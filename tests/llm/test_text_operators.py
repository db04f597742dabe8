"""Text operators against plain versions of themselves, on small made-up documents."""

from __future__ import annotations

import glob
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from merchlake.llm import contamination, lines, passages, simhash
from merchlake.llm.pages import main_text

SCHEMA = "doc_id long, text string, id string, words int, fingerprint string, lines string"


def made_up_documents(seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Random texts with shared passages, copies, near copies and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "THE", "the", "a-b", "é"]
    shared = [" ".join(rng.choices(words, k=size)) for size in (12, 13, 30, 60)]
    docs: list[tuple[int | None, str | None]] = []
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(rng.randint(0, 3), rng.choice(shared))
        docs.append((i * 7 % 61, "\n".join(parts)))
    docs += [(70 + i, docs[i][1]) for i in range(5)]
    docs += [(80, docs[9][1] + " more"), (81, None), (82, ""), (83, " \n\t "), (84, "one"), (85, "\n".join("abcabcabc")),
             (86, " ".join(["again"] * 5000)), (87, docs[9][1]), (87, docs[9][1]), (None, docs[9][1])]
    return docs


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x", 1, "y", "z") for i, text in made_up_documents()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def known() -> dict[int, str]:
    return {i: text or "" for i, text in made_up_documents() if i is not None}


def test_repeated_passages_equal_a_plain_search(documents):
    texts = {i: text.split() for i, text in known().items()}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        for j in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][j:j + 13]), i)
    rows = passages.remove_repeated_passages(documents).collect()
    assert Counter(row["doc_id"] for row in rows) == Counter(i for i, _ in made_up_documents())
    removed = 0
    for row in rows:
        if row["doc_id"] is None:
            assert row["n_removed"] == 0
            continue
        words = texts[row["doc_id"]]
        gone = {j + k for j in range(len(words) - 12) for k in range(13)
                if first[tuple(words[j:j + 13])] < row["doc_id"]}
        assert (row["n_words"], row["n_removed"]) == (len(words), len(gone))
        assert row["text"] == " ".join(word for j, word in enumerate(words) if j not in gone)
        removed += len(gone)
    assert removed > 200


def test_repeated_lines_equal_a_plain_search(documents):
    texts = {i: text.split("\n") for i, text in known().items() if i != 83}
    first: dict[tuple, tuple] = {}
    for i in sorted(texts):
        for j in range(len(texts[i]) - 2):
            first.setdefault(tuple(x.strip() for x in texts[i][j:j + 3]), (i, j))
    out = lines.remove_repeated_lines(documents.filter("doc_id <> 83"))
    assert out.columns == documents.columns
    for row in out.collect():
        kept = texts[row["doc_id"]]
        if all(line.strip() for line in kept):
            gone = {j + k for j in range(len(kept) - 2) for k in range(3)
                    if first[tuple(x.strip() for x in kept[j:j + 3])] < (row["doc_id"], j)}
            assert row["text"] == "\n".join(line for j, line in enumerate(kept) if j not in gone)


def test_benchmark_windows_equal_a_plain_search(spark, documents):
    texts = known()
    items = [(1, " ".join(texts[9].split()[:25])), (2, "w1 w2 not there at all in any of the documents w3"),
             (3, "one"), (4, None), (5, ""), (6, " ".join(texts[21].upper().split()[-12:])), (6, "again AGAIN")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern, lower = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {65 + i: 97 + i for i in range(26)}
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall((text or "").translate(lower))
        for j in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[j:j + 10])].add(str(item))
    found = contamination.find_benchmark_passages(documents, benchmark).filter("doc_id IS NOT NULL").collect()
    for row in found:
        words = pattern.findall(texts[row["doc_id"]].translate(lower))
        hit, seen = set(), set()
        for size in {len(window) for window in windows}:
            for j in range(len(words) - size + 1):
                if tuple(words[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    seen |= windows[tuple(words[j:j + size])]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(seen))
    assert sum(row["n_hit"] > 0 for row in found) > 3
    clean = contamination.find_benchmark_passages(documents, benchmark.limit(0))
    assert clean.filter("n_hit > 0").count() == 0


def test_contamination_of_greek_capitals_and_of_rows_with_one_id(spark):
    greek = "\u039f\u0394\u039f\u03a3{}\u0391\u0392 \u0393\u0394 \u0395\u0396"
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, greek.format(".")), (2, "one"), (2, passage), (2, passage), (None, passage), (None, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([("g", greek.format(" ")), ("p", passage)], "item_id string, text string")
    found = contamination.find_benchmark_passages(docs, benchmark).collect()
    assert Counter((row["doc_id"], row["n_words"], row["n_hit"], *row["items"]) for row in found) == Counter(
        [(1, 4, 4, "g"), (2, 1, 0), (2, 12, 12, "p"), (2, 12, 12, "p"), (None, 12, 12, "p"), (None, 0, 0)])


def plain_fingerprint(text: str) -> int:
    words = text.encode().translate(simhash.LOWER).split()
    shingles = [b" ".join(words[j:j + 4]) for j in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 3)
    marks = {i: plain_fingerprint(text) for i, text in known().items()}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.link_near_duplicates(documents).filter("doc_id IS NOT NULL").collect()
    assert {(row["doc_id"], row["fingerprint"] % 2**64, row["component_id"]) for row in rows} == {
        (i, marks[i], group[i]) for i in marks}


@pytest.mark.parametrize("operator", [passages.remove_repeated_passages, lines.remove_repeated_lines,
                                      simhash.link_near_duplicates])
def test_empty_tables_give_empty_results(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def test_main_text_keeps_the_article_and_drops_the_rest():
    page = ("<html><head><title>No</title><script>var a='</p>';</script></head><body><nav><a href=/>No</a></nav>"
            "<div class='cookie-notice'>No</div><article><h1>A&amp;B</h1><p>Long  text <b>bo</b>ld<br>line"
            "<p>Short.<ul><li>one<li>two</ul><aside>No</aside></article><div id='comments'><p>No comment</p></div>"
            "<footer>No</footer></body></html>")
    assert main_text(page) == "A&B Long text bold line Short. one two"
    assert [main_text(text) for text in (None, "", "<nav>menu</nav>", "plain <b>te</b>xt", "<p>a<p>b")] == [
        "", "", "", "plain text", "a b"]
