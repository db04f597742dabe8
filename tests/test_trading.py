"""Reports on trading against DuckDB, and communities of products on planted groups."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from merchlake import jobs
from merchlake.plans import communities, trading
from duckdb_compare import compare, duckdb_rows

PAIRS = "product_a long, product_b long, pair_orders long"


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (jobs.comparable_store_sales, trading.COMPARABLE_STORE_SALES_SQL), (jobs.stock_reconciliation, trading.STOCK_RECONCILIATION_SQL),
    (jobs.promotion_uplift, trading.PROMOTION_UPLIFT_SQL)], ids=["comparable", "stock", "promotions"])
def test_matches_duckdb(spark, data_root, scale, job, sql):
    assert compare(job(spark, f"{data_root}/{scale}"), sql, f"{data_root}/{scale}") == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_margin_changes_and_their_drivers(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    columns, rows = duckdb_rows(trading.MARGIN_CHANGE_DRIVERS_SQL, folder)
    expected = {row[:2]: dict(zip(columns, row, strict=True)) for row in rows}
    found = {(row["category"], row["quarter"]): row for row in jobs.margin_change_drivers(spark, folder).collect()}
    assert found.keys() == expected.keys() and found
    for key, row in found.items():
        assert all(row[name] == expected[key][name] for name in ("net_sales", "gross_margin", "margin_change"))
        assert all(abs(float(row[name]) - float(expected[key][name])) <= 0.01 for name in ("price_effect", "cost_effect"))
        assert row["price_effect"] + row["cost_effect"] + row["volume_effect"] == row["margin_change"]


def modularity(links: list[tuple[int, int, int]], groups: dict[int, int]) -> float:
    total = sum(weight for *_, weight in links)
    inside, ends = Counter(), Counter()
    for a, b, weight in links:
        ends[groups[a]] += weight
        ends[groups[b]] += weight
        inside[groups[a]] += weight * (groups[a] == groups[b])
    return sum(inside[group] / total - (ends[group] / (2 * total)) ** 2 for group in ends)


def test_planted_groups_are_the_communities(spark):
    # Made-up baskets: nine in ten hold products of one group only.
    rng, links = random.Random(4), Counter()
    for _ in range(6000):
        group = rng.randrange(10)
        items = rng.sample(range(group, 80, 10), 3) if rng.random() < 0.9 else rng.sample(range(80), 3)
        links.update((a, b) for a in items for b in items if a < b)
    rows = communities.product_communities(spark.createDataFrame([(*pair, n) for pair, n in links.items()], PAIRS)).collect()
    assert sorted(map(tuple, rows)) == [(product, product % 10, 8) for product in range(80)]


def test_communities_of_odd_links(spark):
    def of(*links: tuple) -> list[tuple]:
        return sorted(map(tuple, communities.product_communities(spark.createDataFrame(list(links), PAIRS)).collect()))
    assert of() == []
    assert of((1, 2, 5), (8, 9, 7)) == [(1, 1, 2), (2, 1, 2), (8, 8, 2), (9, 8, 2)]
    # All products in all baskets: nothing beats one community.
    assert {row[1] for row in of(*((a, b, 5) for a in range(6) for b in range(a + 1, 6)))} == {0}


def test_communities_beat_brands(spark, data_root):
    folder = f"{data_root}/sf0.01"
    links = [tuple(row)[:3] for row in jobs.product_pair_affinity(spark, folder).select("product_a", "product_b", "pair_orders").collect()]
    found = {row["product_id"]: row["community_id"] for row in jobs.product_communities(spark, folder).collect()}
    brands = defaultdict(int, {row["product_id"]: row["brand_id"] or 0 for row in jobs.staged(spark, folder, "products").collect()})
    assert found.keys() == {product for link in links for product in link[:2]}
    assert modularity(links, found) >= max(0, 0.95 * modularity(links, brands))


def test_passes_do_not_inflate_the_plan(spark):
    # A chain of products takes many passes; each must be planned from its table alone.
    found = communities.product_communities(spark.createDataFrame([(n, n + 1, 5) for n in range(40)], PAIRS))
    assert len(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 30
    assert found.count() == 41
