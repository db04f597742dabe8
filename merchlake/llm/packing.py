"""Packing of tokenised documents into sequences of a fixed length with hardly any room left.

The plan is made from the number of pieces of each length, not from the pieces: best-fit
places the longest lengths first, each into the fullest sequences that still have room, and
treats all sequences with equal contents as one. Its size depends on the sequence length
only. The pieces then take the planned slots: each has a rank among those of its length, and
a slot names the ranks that it takes. No length meets in one task, however common it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from merchlake.llm.tables import Steps, read_table, text_chunks
from merchlake.llm.words import before, byte_table, text_bytes, word_array

TOKENIZER_FILE = "word_bpe_49k.json"
#: Tokens of a training sequence.
CAPACITY = 2048
#: Token that ends each document.
END = 0
#: Characters of text that a task holds as arrays at once.
CHUNK = 8_000_000
BLANKS = byte_table(" \t\n\r")
MARKS = byte_table(".,;:!?")
LETTERS = byte_table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")

SLOTS = "length long, first_rank long, n long, first_sequence long, offset long, per_sequence long"


class WordEncoder:
    """Token ids of words, remembered from one batch of texts to the next.

    No token of this vocabulary crosses white space or the place between a letter or digit
    and a punctuation mark after it, so that each word can be encoded by itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        self.tokenizer, self.known = None, {}

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "tokenizer": None, "known": {}}

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Packed 32-bit token ids of each word."""
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.definition)
        new = [word for word in words if word not in self.known]
        encoded = self.tokenizer.encode_batch([word.decode() for word in new], add_special_tokens=False)
        if len(self.known) > 500_000:
            self.known = {word: self.known[word] for word in words if word in self.known}
        self.known.update((word, np.array(ids.ids, "<u4").tobytes()) for word, ids in zip(new, encoded))
        return [self.known[word] for word in words]


def _encode_texts(encoder: WordEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each ended by ``END``, and where each text begins."""
    data, bounds = text_bytes(texts)
    inside = ~BLANKS[data]
    first = inside & (~before(inside, bounds) | MARKS[data] & before(LETTERS[data], bounds))
    words = word_array(data, inside, first).dictionary_encode()
    packed = encoder.encode(words.dictionary.to_pylist())
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    tokens, begins = np.frombuffer(b"".join(packed), "<u4"), np.cumsum(sizes) - sizes

    codes = words.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    shifts = np.repeat(begins[codes] - ends[:-1], sizes[codes])
    bounds = ends[np.searchsorted(np.flatnonzero(first), bounds)] + np.arange(len(bounds))
    out = np.full(bounds[-1], END, "<u4")
    inner = np.ones(len(out), bool)
    inner[bounds[1:] - 1] = False
    out[inner] = tokens[shifts + np.arange(len(shifts))]
    return out, bounds


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of documents, cut into pieces of at most ``capacity`` tokens.

    Each document is followed by token 0. Only longer ones are cut; all their pieces but the
    last are full. Special tokens are not added. A null text is empty and gives one piece of
    one token. Returns ``id_column``, piece (from 0), start (tokens of the document before the
    piece) and ids (little-endian unsigned 32-bit integers); other columns are left out.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoder = spark.sparkContext.broadcast(WordEncoder(path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, CHUNK):
            tokens, bounds = _encode_texts(encoder.value, batch.column(1))
            lengths = np.diff(bounds)
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            offsets = np.append(bounds[row] + piece * capacity, bounds[-1]) * 4
            ids = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece), pa.array(piece * capacity), ids.cast(pa.binary())],
                [id_column, "piece", "start", "ids"])

    texts = docs.select(id_column, text_column)
    return texts.mapInArrow(cut, f"`{id_column}` {texts.dtypes[0][1]}, piece long, start long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for ``counts[length]`` pieces of each length, longest first.

    Each slot (length, first_rank, n, first_sequence, offset, per_sequence) takes the next
    ``n`` pieces of its length: ``per_sequence`` of them lie side by side from ``offset`` on in
    each sequence from ``first_sequence`` on.
    """
    slots = []
    #: Runs (first sequence, number) of sequences with equal contents, by the room left in them.
    runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for room in range(length, capacity + 1):
            per = room // length
            if room == capacity and left:
                runs[room].append((sequences, -(-left // per)))
                sequences += -(-left // per)
            while left and runs[room]:
                first, number = runs[room].pop()
                full = min(left // per, number)
                for used, each in ((full, per), (int(full < number and left % per > 0), left % per)):
                    if used:
                        slots.append((length, rank, used * each, first, capacity - room, each))
                        runs[room - each * length].append((first, used))
                        rank, left, first, number = rank + used * each, left - used * each, first + used, number - used
                if number:
                    runs[room].append((first, number))
            if not left:
                break
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_column: str = "length") -> DataFrame:
    """Give each piece a place in as few sequences of ``capacity`` tokens as best-fit finds.

    Adds sequence_id and offset, the place of the piece's first token in its sequence. The
    pieces of a sequence leave no gap. Lengths go from 1 to ``capacity``. Repeated rows are
    separate pieces. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    steps = Steps(spark, "packing")
    stored = steps.store("pieces", pieces.select(
        *columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")))
    counts = steps.store("counts", stored.groupBy(F.col(length_column).alias("_length"), "_part").count())
    histogram = {row["_length"]: row["n"] for row in counts.groupBy("_length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(plan_sequences(histogram, capacity), SLOTS)

    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_length", F.col("_part").alias("_of"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    # Ranks are counted within the part that one task wrote, so no window grows with the corpus.
    within = Window.partitionBy(length_column, "_part").orderBy("_row")
    ranked = stored.withColumn("_rank", F.row_number().over(within) - 1).join(
        starts, (F.col(length_column) == F.col("_length")) & (F.col("_part") == F.col("_of")))
    rank = F.col("_start") + F.col("_rank") - F.col("s.first_rank")
    placed = ranked.join(F.broadcast(slots.alias("s")), (F.col("_length") == F.col("s.length"))
                         & (rank >= 0) & (rank < F.col("s.n")))
    return placed.select(*[stored[name] for name in columns],
                         (F.col("s.first_sequence") + F.floor(rank / F.col("s.per_sequence"))).alias("sequence_id"),
                         (F.col("s.offset") + rank % F.col("s.per_sequence") * F.col("_length")).alias("offset"))


def packing_report(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_path)
    return pack(pieces.select("doc_id", F.col("piece").cast("int").alias("piece"), "start",
                              (F.octet_length("ids") / 4).cast("long").alias("length"),
                              F.crc32("ids").alias("ids_crc32")))
