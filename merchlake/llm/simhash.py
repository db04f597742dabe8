"""Near duplicates by SimHash fingerprints, found with BK-trees.

A BK-tree keeps each fingerprint under its parent by their Hamming distance. A search
within radius r for a fingerprint at distance d from a node only follows the edges
d - r .. d + r. One tree over all fingerprints would neither fit into a task nor be
bounded for a broadcast, so the trees are sharded: the 64 bits are cut into six blocks,
and two fingerprints that differ in at most four bits agree in at least two whole blocks.
Each of the 15 pairs of blocks is a shard key, and every link is found in some shard.
A shard with many fingerprints is cut into bounded parts; each part becomes one tree, which
is sent to the other parts of its shard and searched there.

Copies share a fingerprint and take part once. A tree answers with one link per
fingerprint, to the smallest one it is connected to, not with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.components import connected_components
from merchlake.llm.tables import Steps, read_table, text_chunks

SHINGLE = 4
DISTANCE = 4
BLOCKS = 6
PART = 2048
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash: each bit is set if it is in over half of the shingle hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]][:max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=True)),
                         "<u8", len(starts))
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            marks = np.array([fingerprint(text or b"", shingle)
                              for text in batch.column(1).cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "mark"])
    return take


def build_tree(marks: np.ndarray) -> tuple[int, dict] | None:
    """BK-tree over distinct fingerprints; a node is (place in ``marks``, children by distance)."""
    if not len(marks):
        return None
    root = (0, {})
    open_nodes = [(root, np.arange(1, len(marks)))]
    while open_nodes:
        (place, children), rest = open_nodes.pop()
        distances = np.bitwise_count(marks[rest] ^ marks[place])
        for distance in np.unique(distances).tolist():
            below = rest[distances == distance]
            children[distance] = (int(below[0]), {})
            if len(below) > 1:
                open_nodes.append((children[distance], below[1:]))
    return root


def search_tree(tree: tuple[int, dict] | None, marks: np.ndarray, queries: np.ndarray,
                distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each node with neighbours: its place and the places of all queries within ``distance``."""
    open_nodes = [(tree, np.arange(len(queries)))] if tree and len(queries) else []
    while open_nodes:
        (place, children), asking = open_nodes.pop()
        distances = np.bitwise_count(queries[asking] ^ marks[place]).astype(np.int64)
        near = asking[distances <= distance]
        if len(near):
            yield place, near
        for edge, child in children.items():
            follow = asking[np.abs(distances - edge) <= distance]
            if len(follow):
                open_nodes.append((child, follow))


def _links(distance: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for cell in batch.column(0):
                values = cell.values
                marks = values.field("mark").to_numpy().view(np.uint64)
                ids = values.field("first_id").to_numpy()
                in_tree = values.field("in_tree").to_numpy(zero_copy_only=False)
                asks = values.field("asks").to_numpy(zero_copy_only=False)
                order = np.argsort(ids)
                marks, ids, in_tree, asks = marks[order], ids[order], in_tree[order], asks[order]
                nodes, queries = np.flatnonzero(in_tree), np.flatnonzero(asks)
                label = np.arange(len(ids))
                for place, near in search_tree(build_tree(marks[nodes]), marks[nodes], marks[queries], distance):
                    group = np.unique(label[np.append(queries[near], nodes[place])])
                    if len(group) > 1:
                        label[np.isin(label, group[1:])] = group[0]
                linked = np.flatnonzero(label != np.arange(len(ids)))
                found.append((ids[linked], ids[label[linked]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(side)) for side in zip(*found, strict=True)], ["a", "b"])
    return find


def _shard_keys() -> F.Column:
    """For each pair of blocks: its number and the bits of both blocks."""
    edges = np.linspace(0, 64, BLOCKS + 1).round().astype(int)
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    pairs = [np.array(x | y, np.uint64).view(np.int64).item() for x, y in combinations(masks, 2)]
    return F.array(*(F.struct(F.lit(number).alias("pair"), F.col("mark").bitwiseAND(F.lit(mask)).alias("bits"))
                     for number, mask in enumerate(pairs)))


def link_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """SimHash fingerprint and component of every document.

    Letters A-Z are lower-cased, words stand between ASCII white space, and a shingle is
    ``shingle`` consecutive words, repeats included (a shorter text is one shingle).
    Fingerprints that differ in at most ``distance`` bits (four or fewer) are linked.

    Returns one row per input row: ``id_column``, ``fingerprint`` (long, the 64 bits) and
    ``component_id``, the smallest id reachable over links, its own included.

    Null and empty texts have fingerprint zero and link like any other. A row without an
    id gets the component of its fingerprint; if all rows of a component lack ids, null.
    Repeated rows are returned as often as they occur. Other columns are ignored.
    """
    if distance >= BLOCKS - 1:
        raise ValueError(f"distance must be below {BLOCKS - 1}: two whole blocks must agree")
    steps = Steps(docs.sparkSession, "simhash")
    marked = steps.store("marks", docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        _fingerprints(shingle), "id long, mark long"))
    marks = steps.store("distinct", marked.filter("id IS NOT NULL").groupBy("mark").agg(F.min("id").alias("first_id")))

    keyed = steps.store("keyed", marks.withColumn("key", F.explode(_shard_keys())).select("key.*", "mark", "first_id"))
    sizes = steps.store("sizes", keyed.groupBy("pair", "bits").agg(F.count("*").alias("size")).filter("size > 1"))
    shards = (keyed.join(sizes, ["pair", "bits"])
              .withColumn("parts", F.ceil(F.col("size") / PART).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("mark", "pair"), F.col("parts")).cast("int")))
    links = steps.store("links", _cells(shards).mapInArrow(_links(distance), "a long, b long"))
    steps.drop("keyed", "sizes")

    components = connected_components(links, steps)
    marks = steps.store("components", marks.join(components, marks.first_id == components.node, "left").select(
        "mark", F.coalesce("component", "first_id").alias("component_id")))
    return marked.join(marks, "mark", "left").select(
        F.col("id").alias(id_column), F.col("mark").alias("fingerprint"), "component_id")


def _cells(shards: DataFrame) -> DataFrame:
    """One row per two parts of a shard that meet: the members of the tree and those that search it."""
    meets = F.expr("transform(sequence(0, parts - 1), other -> struct("
                   "least(part, other) AS tree, greatest(part, other) AS asking))")
    return (shards.withColumn("cell", F.explode(meets))
            .groupBy("pair", "bits", "cell")
            .agg(F.collect_list(F.struct(
                "mark", "first_id", (F.col("part") == F.col("cell.tree")).alias("in_tree"),
                (F.col("part") == F.col("cell.asking")).alias("asks"))).alias("members"))
            .select("members"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    linked = link_near_duplicates(read_table(spark, folder, "documents"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
