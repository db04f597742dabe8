"""Byte-level BPE encoding and decoding in linear time.

Merging pairs by rank rescans a text for every merge. Here, an Aho-Corasick automaton
lists all tokens at every place of a piece in one pass; it needs text, so each byte is
mapped to the Latin-1 character of the same number. Encoding then walks from the longest
token on and steps back where two neighbours can't stand side by side. Two tokens can if
merging their joined bytes gives these two again; the answer is kept per pair. A piece has
just one sequence in which all neighbours fit, the one that merging gives. Each token is
tried at most once per place, which bounds the work by the length of the piece.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.tables import read_table, text_chunks

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The published split pattern of the vocabulary; no token crosses its matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces and pairs of tokens that a worker remembers.
KEPT_PIECES = 100_000
KEPT_PAIRS = 100_000


class PieceCache(dict):
    """Encoded pieces of text.

    A full cache becomes the older generation, from which pieces still in use come back, so
    frequent words stay known however many rare ones pass.
    """

    def __init__(self, encoder: "BytePairEncoder", limit: int):
        super().__init__()
        self.encoder, self.limit, self.older = encoder, limit, {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.pop(piece, None)
        if packed is None:
            packed = array("I", self.encoder.encode_piece(piece.encode())).tobytes()
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        if len(piece) <= 64:
            self[piece] = packed
        return packed


class BytePairEncoder:
    """Encodes texts to token ids and back. ``ranks`` has the id of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.pattern = ranks, pattern
        self.split = regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.neighbours: dict[int, bool] = {}
        self.pieces = PieceCache(self, KEPT_PIECES)

    def __reduce__(self):
        return BytePairEncoder, (self.ranks, self.pattern)

    def merge(self, data: bytes) -> list[int]:
        """Token ids by merging the pair of lowest rank until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [(self.ranks[pair], i) for i in range(len(parts) - 1)
                      if (pair := parts[i] + parts[i + 1]) in self.ranks]
            if not ranked:
                break
            _, i = min(ranked)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoded piece."""
        pair = left << 32 | right
        known = self.neighbours.get(pair)
        if known is None:
            if len(self.neighbours) >= KEPT_PAIRS:
                self.neighbours.clear()
            joined = self.tokens[left] + self.tokens[right]
            known = self.neighbours[pair] = joined not in self.ranks and self.merge(joined) == [left, right]
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        untried: list[list[int]] = [[] for _ in piece]
        sizes = self.sizes
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            untried[end + 1 - sizes[token]].append(token)
        found: list[int] = []
        place = 0
        while place < len(piece):
            if untried[place]:
                token = untried[place].pop()
                if not found or self.fits(found[-1], token):
                    found.append(token)
                    place += sizes[token]
            elif found:
                place -= sizes[found.pop()]
            else:
                raise ValueError("the vocabulary has no token for some byte")
        return found

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))


def decode(tokens: dict[int, bytes], ids: bytes) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def both_ways(encoder: BytePairEncoder, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Packed token ids of texts and the bytes decoded from them, in small pieces.

    A batch can hold tens of megabytes of text; its ids, decoded bytes and their copies would
    take several times as much at once.
    """
    for column in batches:
        for piece in text_chunks(iter([pa.RecordBatch.from_arrays([column, column], ["id", "text"])])):
            ids = [encoder.encode(text.as_py() or "") for text in piece.column(1)]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array([decode(encoder.tokens, one) for one in ids], pa.binary())],
                ["ids", "decoded"])


class SparkTokenizer:
    """Column functions over one vocabulary, which is sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """``path`` names a rank file; by default, that of the folder in TOKENIZER_DIR."""
        ranks = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        encoder = BytePairEncoder(ranks)
        self.encoder = spark.sparkContext.broadcast(encoder)
        self.tokens = spark.sparkContext.broadcast(encoder.tokens)

    def encode(self, text: Column | str) -> Column:
        """Binary column of packed token ids; null and empty texts have none.

        Special tokens are ordinary text. Texts of any length are encoded whole.
        """
        encoder = self.encoder

        @F.arrow_udf("binary")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array([encoder.value.encode(text.as_py() or "") for text in texts], pa.binary())
        return encode_texts(text)

    def decode(self, ids: Column | str) -> Column:
        """Binary column of the bytes behind packed token ids; null gives no bytes."""
        tokens = self.tokens

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in batches:
                yield pa.array([decode(tokens.value, ids.as_py() or b"") for ids in column], pa.binary())
        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Struct of packed token ids (``ids``) and the bytes decoded from them (``decoded``).

        One worker does both, which needs half the memory of two separate columns.
        """
        encoder = self.encoder

        @F.arrow_udf("ids binary, decoded binary")
        def round_trips(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from both_ways(encoder.value, batches)
        return round_trips(text)


def tokenization_report(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    tokenizer = SparkTokenizer(spark, ranks_path)
    encoded = read_table(spark, folder, "documents").select("doc_id", tokenizer.round_trip("text").alias("both"))
    return encoded.select("doc_id", "both.*").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
