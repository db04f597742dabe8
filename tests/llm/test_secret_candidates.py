"""What the network gets to read; all passwords and keys are made up for the test."""

from __future__ import annotations

import random

from merchlake.llm import secrets
from merchlake.llm.secrets import BEFORE, VIEW, find_candidates


def values(text: str) -> set[str]:
    return {text[one["start"]:one["until"]] for one in find_candidates(text, [])}


def test_short_and_digit_free_values_are_candidates():
    assert "CorrectHorseBattery" in values("passphrase: CorrectHorseBattery")
    assert "hunter" in values("the password is hunter")
    assert "x7!" in values("pin = 'x7!'")
    assert any("hunter2x" in value for value in values("pwd=hunter2x"))
    assert values("nothing to see here") == set()


def test_every_part_of_a_long_run_is_read():
    key = "k3yK3yk3yK3yk3yK3yk3yK3yk3yK3y12"
    for length in range(40, 400, 7):
        text = "see " + "a/" * length + key + "/b" * 90
        views = [one["shown"][BEFORE:BEFORE + VIEW] for one in find_candidates(text, [])]
        assert any(key in view for view in views)


def test_only_views_that_a_finding_overlaps_are_labelled():
    text = "1" * 200
    assert [one["secret"] for one in find_candidates(text, [(2, 0, 10)])] == [True, False, False, False, False, False]


def test_training_reads_every_candidate_in_every_turn(spark, monkeypatch):
    monkeypatch.setattr(secrets, "PART_ROWS", 1500)
    rng = random.Random(5)
    # Made-up keys and order numbers.
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    order = lambda: f"order-{rng.randint(10**11, 10**12)}"
    rows = [(secrets.shown_context(text, 0, len(text)), kind) for kind, make in ((True, key), (False, order))
            for text in (make() for _ in range(2500))]
    views = spark.createDataFrame(rows, "shown string, secret boolean")
    learnt = views.filter("pmod(xxhash64(shown), 4) <> 3").count()
    network = secrets.train_on_all(views, turns=2)
    # Four partitions side by side, each in batches of about 64.
    assert learnt > 3500 and 2 * (learnt // 4 // 64) <= network.steps < 2 * (learnt // 4 // 64 + 8)
    fresh = [secrets.shown_context(text, 0, len(text)) for text in [*(key() for _ in range(50)), *(order() for _ in range(50))]]
    found = network.probability(fresh) >= network.threshold
    assert found[:50].sum() >= 40 and found[50:].sum() == 0
