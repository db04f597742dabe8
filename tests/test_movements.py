"""Level shifts, price response, return curves and delivery bursts on made-up sales."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from merchlake.plans import movements

MONDAY = dt.date(2024, 1, 1)
ITEMS = "order_item_id long, order_id long, product_id long, quantity long, net_amount decimal(18,2)"
ORDERS = "order_id long, store_id long, order_date date, order_status string"


def sales(spark, rows: list[tuple]):
    """Lines and orders from (store, date, product, quantity, net amount)."""
    items = [(i, i, product, quantity, None if net is None else Decimal(str(net))) for i, (_, _, product, quantity, net) in enumerate(rows)]
    orders = [(i, store, date, "completed") for i, (store, date, *_) in enumerate(rows)]
    return spark.createDataFrame(items, ITEMS), spark.createDataFrame(orders, ORDERS)


@pytest.mark.parametrize("seed", range(12))
def test_shifts_equal_those_of_trying_every_split(seed):
    rng = np.random.default_rng(seed)
    n, least = 26, 4
    values = rng.normal(0, 0.2, n) + np.repeat(rng.integers(0, 3, 4), [7, 6, 7, 6]) * (seed % 3)
    penalty = 1.5 * np.mean(np.diff(values) ** 2) * math.log(n)
    splits = [cut for k in range(6) for cut in combinations(range(least, n - least + 1), k)
              if all(b - a >= least for a, b in zip(cut, cut[1:]))]
    costs = [sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip((0, *cut), (*cut, n))) + penalty * len(cut)
             for cut in splits]
    assert movements.find_shifts(values, least) == list(splits[int(np.argmin(costs))])


def test_a_lasting_change_is_found_and_constant_shares_are_not(spark):
    rows = []
    for week in range(40):
        day = MONDAY + dt.timedelta(weeks=week, days=week % 7)
        level = 30 if week < 23 else 60
        rows += [(1, day, 1, 1, level + week % 3), (2, day, 1, 1, 100 - level - week % 3), (3, day, 1, 1, 100)]
    rows += [(1, MONDAY - dt.timedelta(days=1), 1, 1, 9000), (4, MONDAY + dt.timedelta(weeks=40), 1, 1, 9000),
             (1, MONDAY, 1, 1, None)]
    found = movements.sales_level_shifts(*sales(spark, rows)).collect()
    week = MONDAY + dt.timedelta(weeks=23)
    assert sorted((row["store_id"], row["shift_week"]) for row in found) == [(1, week), (2, week)]
    assert [row["level_after"] > row["level_before"] for row in sorted(found)] == [True, False]
    assert movements.sales_level_shifts(*sales(spark, [])).count() == 0


def test_elasticity_equals_a_fit_with_all_constants(spark):
    rng = np.random.default_rng(5)
    rows, seen = [], []
    for product in range(40):
        for month in range(1, 13):
            if rng.random() < 0.6:
                price = 20 * (1 + product % 5) * math.exp(rng.normal(0, 0.3))
                units = max(1, round(math.exp(9 + product % 3 + 0.2 * month - 1.8 * math.log(price) + rng.normal(0, 0.05))))
                net = round(price * units, 2)
                rows.append((1, dt.date(2024, month, 1 + product % 28), product, units, net))
                seen.append((product, month, math.log(net / units), math.log(units)))
    rows += [(1, dt.date(2024, 1, 1), 90, 3, 30), (1, dt.date(2024, 1, 1), 91, 1, 9), (1, dt.date(2024, 1, 1), 1, 0, 5)]
    catalogue = spark.createDataFrame([(i, " TOPS" if i % 2 else "tops") for i in range(40)] + [(90, "Dresses"), (91, "Shoes")],
                                      "product_id long, category string")
    products, months = sorted({row[0] for row in seen}), sorted({row[1] for row in seen})
    design = np.array([[row[2], *(row[0] == p for p in products), *(row[1] == m for m in months)] for row in seen], float)
    expected = np.linalg.lstsq(design, np.array([row[3] for row in seen]), rcond=None)[0][0]
    found = {row["category"]: row for row in movements.price_elasticity(*sales(spark, rows), catalogue).collect()}
    assert set(found) == {"Tops", "Dresses"} and found["Dresses"]["elasticity"] is None
    assert found["Tops"]["elasticity"] == pytest.approx(expected, abs=1e-6) and expected == pytest.approx(-1.8, abs=0.1)
    assert (found["Tops"]["products"], found["Tops"]["observations"]) == (len(products), len(seen))


def test_return_curve_equals_one_computed_by_hand(spark):
    day = [MONDAY + dt.timedelta(days=i) for i in range(12)]
    items, orders = sales(spark, [(1, day[0], 1, 1, 9)] * 4 + [(1, day[8], 1, 1, 9)] * 3 + [(1, day[10], 1, 1, 9)])
    returns = spark.createDataFrame([(0, day[2]), (0, day[9]), (1, day[5]), (4, day[10]), (5, day[11]), (6, day[1]), (2, None)],
                                    "order_item_id long, return_date date")
    products = spark.createDataFrame([(1, None)], "product_id long, category string")
    curve = sorted(tuple(row)[1:] for row in movements.return_survival_curves(items, orders, returns, products).collect())
    # Day 2: lines 0 to 3 and 4 and 5 are observed, and 0 and 4 return. Day 5: 1, 2 and 3 are left.
    assert curve == [(2, 6, 2, pytest.approx(4 / 6)), (5, 3, 1, pytest.approx(4 / 6 * 2 / 3))]


def test_a_burst_ends_after_more_than_an_hour(spark):
    start = dt.datetime(2024, 1, 1, 10, 59, 59)
    hour, micro = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    times = [start, start, start + hour, start + 2 * hour + micro, start + 2 * hour + 2 * micro]
    rows = [(1, i % 3, at) for i, at in enumerate(times)] + [(2, 1, start)]
    found = movements.delivery_sessions(spark.createDataFrame(rows, "store_id long, order_id long, loaded_at timestamp")).collect()
    assert sorted(map(tuple, found)) == [
        (1, times[0], times[2], 3, 3, None), (1, times[3], times[4], 2, 2, pytest.approx(3600.000001)), (2, start, start, 1, 1, None)]
