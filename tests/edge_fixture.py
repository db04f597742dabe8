"""A small hand-made retail data set with the edge cases the facts must handle.

All names, emails and amounts are made up for the tests. It covers a returned
order that still counts as a sale, a per-line discount, a line price different
from the list price, stock of another brand's product, a store with only a
cancelled order, an order without lines, an unsold product, a return on a
cancelled order, two partial returns of one line, zero availability and a
rounding tie at 24.025.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from merchlake.sources.schemas import raw_schema

T0 = dt.datetime(2025, 3, 10, 12, 0, 0)

ROWS = {
    "brands": [(1, "NOR", "Northline"), (2, "SOL", "Solstice")],
    "stores": [(10, "North Mall", 1, "physical", "Halifax", "NS", "CA", "2019-04-01"),
               (11, "North Web", 1, "online", "Halifax", "NS", "CA", "2020-02-29"),
               (20, "Sol Plaza", 2, "physical", "Regina", "SK", "CA", "2021-07-15"),
               (21, "Sol Kiosk", 2, "physical", "Regina", "SK", "CA", "2024-10-01")],
    "products": [(100, 1, "N-100", "Tee", "Tops", "12.00", "4.00"),
                 (101, 1, "N-101", "Chino", "Bottoms", "20.05", "8.00"),
                 (200, 2, "S-200", "Parka", "Outerwear", "50.00", "20.00"),
                 (201, 2, "S-201", "Scarf", "Accessories", "5.00", "1.00"),
                 (202, 2, "S-202", "Gown", "Dresses", "80.00", "30.00")],
    "customers": [(1, 1, "Test", "One", "one@example.com", "Halifax", "NS", "none",
                   "2024-01-01", T0),
                  (2, 2, "Test", "Two", "two@example.com", "Regina", "SK", "gold",
                   "2024-06-01", T0)],
    "order_headers": [(1, 1, 10, "store", "2025-03-01", "completed", T0),
                      (2, 1, 10, "store", "2025-03-01", "returned", T0),
                      (3, 1, 11, "mobile", "2025-03-01", "completed", T0),
                      (4, 2, 20, "store", "2025-03-02", "completed", T0),
                      (5, 2, 21, "store", "2025-03-02", "cancelled", T0),
                      (6, 2, 20, "store", "2025-03-03", "completed", T0)],
    "order_items": [(1, 1, 100, 2, "10.00", "0.00", T0),
                    (2, 1, 101, 1, "20.05", "0.00", T0),
                    (3, 2, 100, 1, "10.00", "2.00", T0),
                    (4, 3, 101, 1, "20.05", "20.05", T0),
                    (5, 4, 200, 3, "50.00", "15.00", T0),
                    (6, 5, 201, 1, "5.00", "0.00", T0)],
    "order_returns": [(1, 2, 3, 100, "2025-03-05", 1, "8.00", "size", None, T0),
                      (2, 4, 5, 200, "2025-03-06", 1, "45.00", "defect", None, T0),
                      (3, 4, 5, 200, "2025-03-07", 1, "45.00", "other", None, T0),
                      (4, 5, 6, 201, "2025-03-08", 1, "5.00", "changed_mind", None, T0)],
    "inventory": [(1, 10, 100, 5, 2, "2025-03-31"), (2, 10, 101, 4, 4, "2025-03-31"),
                  (3, 10, 200, 7, 0, "2025-03-31"), (4, 10, 100, 9, 1, "2025-04-30")],
}


def raw_tables(spark: SparkSession, overrides: dict | None = None) -> dict[str, DataFrame]:
    rows = dict(ROWS)
    rows.update(overrides or {})
    return {name: spark.createDataFrame(r, raw_schema(name)) for name, r in rows.items()}
