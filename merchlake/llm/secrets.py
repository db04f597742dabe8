"""Secrets in documents: fixed patterns, and a character network for what they miss.

Patterns find secrets of known form. They also label the training data of a convolutional
network: strings that a pattern reports are secrets, other strings with digits are not. The
network reads each candidate with the characters around it, through an embedding, one
convolution, the maximum over all places and a logistic output. In half of the training
examples the surroundings are blanked, so that the shape of a string counts by itself and
not only the word before it. Its output is calibrated on findings kept from training, and
the reporting threshold is the highest that keeps a set recall on them.

All different candidates of all documents take part in training. Each partition trains a copy
of the network on its candidates, the copies are averaged, and the next turn starts from there.

Candidates are long strings with a digit, and whatever follows an assignment or a word such as
"password", however short. The network reads 64 characters at once; a longer candidate is
shown in overlapping views and reported if one of them looks like a secret.

Texts are read once, whole, and give their findings and candidates; only candidates reach
the network. Pattern findings always stay.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.tables import Steps, read_table
from merchlake.session import shared_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A run of key characters with a digit in it.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]*+[0-9][A-Za-z0-9+/_=-]*+")
SHORTEST = 12
#: A value of any length and form after an assignment or a word for credentials.
VALUE = re.compile(r"""(?:[\w"'\])]\x20*[:=]|\b(?:pass(?:word|phrase|code|wd)?|pwd|pin|secret|token|credentials?|api[_ -]?key)\b"""
                   r"""(?:\x20+(?:is|was))?(?=\x20))\x20*[:=]*\x20*["']?([^\s"'<>,;]+)""", re.IGNORECASE)
KINDS = ("assign", "access", "hex", "network")

BEFORE, VIEW, AFTER = 24, 64, 8
LENGTH = BEFORE + VIEW + AFTER
#: Candidates for which training adds a partition, and most partitions whose copies are averaged.
PART_ROWS, PARTS = 4096, 64
#: Logits are counted in steps of this size for calibration.
STEP = 0.001
RECALL, TURNS = 0.95, 12

SPANS = "array<struct<kind:int,start:int,until:int>>"
CANDIDATES = "array<struct<start:int,until:int,shown:string,secret:boolean>>"


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern findings, by start and kind."""
    found = [(0, *match.span()) for match in ASSIGN.finditer(text) if len(match[2]) >= 6]
    found += [(1, *match.span()) for match in ACCESS.finditer(text) if len(match[0]) >= 20]
    found += [(2, *match.span()) for match in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], span[0]))


def shown_context(text: str, start: int, end: int) -> str:
    """Fixed-length view of at most ``VIEW`` characters with the text before and after."""
    return (text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:end].ljust(VIEW)
            + text[end:end + AFTER].ljust(AFTER))


def find_candidates(text: str, found: list[tuple[int, int, int]]) -> list[dict]:
    """Views of all strings that can be a secret; each knows whether a pattern finding overlaps it."""
    runs = [match.span() for match in CANDIDATE.finditer(text) if match.end() - match.start() >= SHORTEST]
    starts = [start for start, _ in runs]
    for match in VALUE.finditer(text):
        start, end = match.span(1)
        around = bisect_right(starts, start) - 1
        if around < 0 or runs[around][1] < end:
            runs.append((start, end))
    begins = [start for _, start, _ in found]
    ends = list(accumulate((end for _, _, end in found), max))
    candidates = []
    for start, end in sorted(runs):
        last = max(start, end - VIEW)
        for view in (*range(start, last, VIEW // 2), last):
            until = min(end, view + VIEW)
            before = bisect_left(begins, until)
            candidates.append({"start": start, "until": end, "shown": shown_context(text, view, until),
                               "secret": before > 0 and ends[before - 1] > view})
    return candidates


def _codes(shown: list[str]) -> np.ndarray:
    """Character numbers below 128, one row per view; all other characters share one."""
    points = np.frombuffer("".join(shown).encode("utf-32-le"), np.uint32).reshape(len(shown), LENGTH)
    return np.minimum(points, 127).astype(np.int64)


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class SecretNetwork:
    """Character convolution over a candidate's view, with a calibrated threshold."""

    WIDTH, FILTERS, DIMENSIONS = 5, 32, 10

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.layers = [rng.normal(0, 0.3, (128, self.DIMENSIONS)),
                       rng.normal(0, 0.15, (self.WIDTH * (self.DIMENSIONS + 1), self.FILTERS)),
                       np.zeros(self.FILTERS), rng.normal(0, 0.2, self.FILTERS), np.zeros(1)]
        self.means, self.squares = ([np.zeros_like(layer) for layer in self.layers] for _ in range(2))
        self.steps = 0
        self.scale, self.shift, self.threshold = 1.0, 0.0, 2.0

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        embedding, kernel, offset, weights, bias = self.layers
        inside = np.zeros(LENGTH)
        inside[BEFORE:BEFORE + VIEW] = 1
        read = np.concatenate([embedding[codes], np.broadcast_to(inside[:, None], (*codes.shape, 1))], axis=2)
        places = LENGTH - self.WIDTH + 1
        windows = np.concatenate([read[:, j:j + places] for j in range(self.WIDTH)], axis=2)
        active = windows @ kernel + offset
        top = active.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(active, top[:, None], axis=1)[:, 0], 0)
        return pooled @ weights + bias[0], (windows, top, pooled)

    def gradients(self, codes: np.ndarray, error: np.ndarray, state: tuple) -> list[np.ndarray]:
        windows, top, pooled = state
        _, kernel, _, weights, _ = self.layers
        back = error[:, None] * weights * (pooled > 0)
        seen = np.take_along_axis(windows[:, :, None, :], top[:, None, :, None], axis=1)[:, 0]
        into = np.einsum("nf,nfk->kf", back, seen)
        embedding = np.zeros_like(self.layers[0])
        step = self.DIMENSIONS + 1
        for j in range(self.WIDTH):
            part = back[:, :, None] * kernel[j * step:j * step + self.DIMENSIONS].T
            np.add.at(embedding, np.take_along_axis(codes, top + j, axis=1), part)
        return [embedding, into, back.sum(axis=0), error @ pooled, np.array([error.sum()])]

    def learn(self, codes: np.ndarray, truth: np.ndarray, rng: np.random.Generator) -> None:
        """Read all examples once, in random batches."""
        for rows in np.array_split(rng.permutation(len(codes)), len(codes) // 64 + 1):
            batch = codes[rows].copy()
            blank = rng.random(len(rows)) < 0.5
            batch[np.ix_(blank, np.r_[0:BEFORE, LENGTH - AFTER:LENGTH])] = ord(" ")
            logits, state = self.forward(batch)
            error = (_chance(logits) - truth[rows]) / len(rows)
            self.steps += 1
            for layer, gradient, mean, square in zip(
                    self.layers, self.gradients(batch, error, state), self.means, self.squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                layer -= 0.01 * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)

    def calibrate(self, logits: np.ndarray, truth: np.ndarray, counts: np.ndarray, recall: float) -> None:
        """Fit scale, shift and threshold to judged examples, each standing for ``counts`` equal ones."""
        share = counts / counts.sum()
        spread = float(np.sqrt(share @ (logits - share @ logits) ** 2))
        for _ in range(500):
            error = share * (_chance(self.scale * logits + self.shift) - truth)
            self.scale -= 0.05 * float(error @ logits) / (1 + spread)
            self.shift -= 0.2 * float(error.sum())
        chances = _chance(self.scale * logits + self.shift)
        order = np.flatnonzero(truth == 1)
        order = order[np.argsort(chances[order], kind="stable")]
        upto = np.cumsum(counts[order])
        self.threshold = float(chances[order[np.searchsorted(upto, int((1 - recall) * upto[-1]), side="right")]])

    def logits(self, shown: list[str]) -> np.ndarray:
        parts = [self.forward(_codes(shown[i:i + 256]))[0] for i in range(0, len(shown), 256)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, shown: list[str]) -> np.ndarray:
        """Calibrated probability that each viewed candidate is a secret."""
        return _chance(self.scale * self.logits(shown) + self.shift)


def train_network(shown: list[str], secret: list[bool], recall: float = RECALL, turns: int = TURNS,
                  seed: int = 3) -> SecretNetwork:
    """Train on labelled findings at hand; every fourth of each kind serves calibration and the threshold.

    Without examples of both kinds on either side, the network never reports anything.
    """
    network, rng = SecretNetwork(seed), np.random.default_rng(seed)
    truth = np.array(secret, float)
    judge = np.zeros(len(truth), bool)
    for kind in (0, 1):
        judge[np.flatnonzero(truth == kind)[3::4]] = True
    if any(not 0 < truth[part].sum() < part.sum() for part in (judge, ~judge)):
        return network
    codes = _codes(shown)
    for _ in range(turns):
        network.learn(codes[~judge], truth[~judge], rng)
    judged = [shown[i] for i in np.flatnonzero(judge)]
    network.calibrate(network.logits(judged), truth[judge], np.ones(len(judged)), recall)
    return network


def train_on_all(views: DataFrame, recall: float = RECALL, turns: int = TURNS, seed: int = 3) -> SecretNetwork:
    """Train on every row of ``views`` (``shown``, ``secret``), however many there are.

    A fourth of the rows, chosen by a hash, serves calibration and the threshold. Only copies of
    the network and counts of equal outputs reach the driver, never the candidates.
    """
    network = SecretNetwork(seed)
    sides = views.withColumn("place", F.xxhash64("shown")).withColumn("judge", F.expr("pmod(place, 4) = 3"))
    sizes = {(row["judge"], row["secret"]): row["count"] for row in sides.groupBy("judge", "secret").count().collect()}
    if len(sizes) < 4:
        return network
    shared_dir(views.sparkSession)
    # The same rows in the same order in every turn and every run.
    rows = (sides.repartition(min(PARTS, 1 + sum(sizes.values()) // PART_ROWS), "place")
            .sortWithinPartitions("place", "shown", "secret").select("shown", "secret", "judge").checkpoint())
    for turn in range(turns):
        copies = rows.filter("NOT judge").mapInArrow(_learner(network, seed + turn), "network binary, examples long").collect()
        trained = [pickle.loads(row["network"]) for row in copies]
        shares = np.array([row["examples"] for row in copies], float) / sum(row["examples"] for row in copies)
        for name in ("layers", "means", "squares"):
            setattr(network, name, [sum(share * layer for share, layer in zip(shares, same, strict=True))
                                    for same in zip(*(getattr(one, name) for one in trained), strict=True)])
        network.steps = max(one.steps for one in trained)
    counts = (rows.filter("judge").mapInArrow(_rater(network), "level long, secret boolean")
              .groupBy("level", "secret").count().orderBy("level", "secret").collect())
    level, truth, count = (np.array(column, float) for column in zip(*counts, strict=True))
    network.calibrate(level * STEP, truth, count, recall)
    return network


def _learner(network: SecretNetwork, seed: int):
    """One turn of training over a partition; gives the partition's copy of the network."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, examples = pickle.loads(pickle.dumps(network)), np.random.default_rng(seed), 0
        for batch in batches:
            if batch.num_rows:
                own.learn(_codes(batch.column(0).to_pylist()), np.array(batch.column(1).to_pylist(), float), rng)
                examples += batch.num_rows
        if examples:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(own)], pa.binary()), pa.array([examples], pa.int64())],
                                             ["network", "examples"])
    return learn


def _rater(network: SecretNetwork):
    """The network's output for each view, rounded down to a whole number of steps."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = np.floor(np.clip(network.logits(batch.column(0).to_pylist()), -100, 100) / STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(level), batch.column(1)], ["level", "secret"])
    return rate


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("until", pa.int32())]))
    candidate = pa.list_(pa.struct([("start", pa.int32()), ("until", pa.int32()), ("shown", pa.string()),
                                    ("secret", pa.bool_())]))
    for batch in batches:
        found, candidates = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans = find_patterns(text)
            found.append([dict(zip(("kind", "start", "until"), one, strict=True)) for one in spans])
            candidates.append(find_candidates(text, spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, span), pa.array(candidates, candidate)], ["id", "found", "candidates"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 recall: float = RECALL) -> DataFrame:
    """All secrets in each document, as spans of code points with an exclusive end.

    Returns one row per input row: ``id_column`` and ``spans``, an array of (kind, start,
    until) by start and kind. Kinds 0 to 2 are pattern findings: an assignment to a
    password-like name, an access key, a long hexadecimal number. Kind 3 is a string without
    such a finding that the network takes for a secret.

    The network is trained on all different findings and other candidates. Null and empty texts
    have no secrets. Rows with equal or missing ids are handled one by one. Other columns are
    ignored.
    """
    steps = Steps(docs.sparkSession, "secrets")
    read = steps.store("read", docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(
        _read_texts, f"id {docs.schema[id_column].dataType.simpleString()}, found {SPANS}, candidates {CANDIDATES}"))
    shown = read.select(F.explode("candidates").alias("seen")).select("seen.shown", "seen.secret").distinct()
    network = docs.sparkSession.sparkContext.broadcast(train_on_all(steps.store("views", shown), recall))

    @F.arrow_udf("array<boolean>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            flat = lists.flatten()
            report = network.value.probability(flat.to_pylist()) >= network.value.threshold
            yield pa.ListArray.from_arrays(
                np.r_[0, np.cumsum([len(one) if one.is_valid else 0 for one in lists])].astype(np.int32),
                pa.array(report, pa.bool_()))

    marked = read.select("id", "found", "candidates", judged(F.expr("transform(candidates, x -> x.shown)")).alias("yes"))
    added = F.expr("""array_distinct(transform(
                      filter(arrays_zip(candidates, yes), x -> x.yes AND NOT x.candidates.secret),
                      x -> struct(3 AS kind, x.candidates.start AS start, x.candidates.until AS until)))""")
    in_order = """array_sort(spans, (a, b) -> CASE WHEN a.start <> b.start THEN a.start - b.start
                  ELSE a.kind - b.kind END)"""
    return marked.select(F.col("id").alias(id_column), F.concat("found", added).alias("spans")).select(
        id_column, F.expr(in_order).alias("spans"))


def _joined(spans: str) -> Column:
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat(array({names})[x.kind], ':', x.start, ':', x.until)), ',')")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pattern findings of each document by kind, their digest, and all spans in plain text."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = {kind: F.expr(f"cast(size(filter(spans, x -> x.kind = {i})) AS long)") for i, kind in enumerate(KINDS)}
    return found.select("doc_id", *(count[kind].alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(_joined("filter(spans, x -> x.kind < 3)"), 256).alias("base_sha256"),
                        _joined("spans").alias("spans"))
