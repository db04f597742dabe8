"""One definition of the landed retail tables shared by loading, staging and checks.

The landed tables are raw: money and dates arrive as text, ids and counts as
64-bit integers. Everything below is declared once and reused by the loaders,
the staging transforms, the data checks and the audits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RAW_TABLES = ("brands", "stores", "products", "customers", "order_headers",
              "order_items", "order_returns", "inventory")

_L, _S, _TS = T.LongType(), T.StringType(), T.TimestampType()

RAW_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "brands": [("brand_id", _L), ("brand_code", _S), ("brand_name", _S)],
    "stores": [("store_id", _L), ("store_name", _S), ("brand_id", _L), ("store_type", _S),
               ("city", _S), ("province", _S), ("country", _S), ("opened_date", _S)],
    "products": [("product_id", _L), ("brand_id", _L), ("sku", _S), ("product_name", _S),
                 ("category", _S), ("unit_price", _S), ("unit_cost", _S)],
    "customers": [("customer_id", _L), ("brand_id", _L), ("first_name", _S), ("last_name", _S),
                  ("email", _S), ("city", _S), ("province", _S), ("loyalty_tier", _S),
                  ("signup_date", _S), ("loaded_at", _TS)],
    "order_headers": [("order_id", _L), ("customer_id", _L), ("store_id", _L), ("channel", _S),
                      ("order_date", _S), ("order_status", _S), ("loaded_at", _TS)],
    "order_items": [("order_item_id", _L), ("order_id", _L), ("product_id", _L),
                    ("quantity", _L), ("unit_price", _S), ("discount_amount", _S),
                    ("loaded_at", _TS)],
    "order_returns": [("return_id", _L), ("order_id", _L), ("order_item_id", _L),
                      ("product_id", _L), ("return_date", _S), ("quantity_returned", _L),
                      ("return_amount", _S), ("return_reason", _S), ("return_note", _S),
                      ("loaded_at", _TS)],
    "inventory": [("inventory_id", _L), ("store_id", _L), ("product_id", _L),
                  ("quantity_on_hand", _L), ("quantity_reserved", _L), ("snapshot_date", _S)],
}


def raw_schema(name: str) -> T.StructType:
    """Declared Spark schema of a landed table."""
    return T.StructType([T.StructField(c, t, True) for c, t in RAW_COLUMNS[name]])


# Primary key of each landed table: always its first column.
PRIMARY_KEYS = {name: cols[0][0] for name, cols in RAW_COLUMNS.items()}


@dataclass(frozen=True)
class Relationship:
    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


# The twelve declared foreign keys of the landed tables.
RELATIONSHIPS = (
    Relationship("stores", "brand_id", "brands", "brand_id"),
    Relationship("products", "brand_id", "brands", "brand_id"),
    Relationship("customers", "brand_id", "brands", "brand_id"),
    Relationship("order_headers", "customer_id", "customers", "customer_id"),
    Relationship("order_headers", "store_id", "stores", "store_id"),
    Relationship("inventory", "store_id", "stores", "store_id"),
    Relationship("order_items", "order_id", "order_headers", "order_id"),
    Relationship("order_returns", "order_id", "order_headers", "order_id"),
    Relationship("order_items", "product_id", "products", "product_id"),
    Relationship("order_returns", "product_id", "products", "product_id"),
    Relationship("inventory", "product_id", "products", "product_id"),
    Relationship("order_returns", "order_item_id", "order_items", "order_item_id"),
)

# Accepted values of the six enumerated columns, in declared order.
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("stores", "store_type"): ("physical", "online"),
    ("products", "category"): ("Tops", "Bottoms", "Dresses", "Outerwear", "Accessories"),
    ("customers", "loyalty_tier"): ("none", "silver", "gold"),
    ("order_headers", "channel"): ("store", "ecommerce", "mobile"),
    ("order_headers", "order_status"): ("completed", "cancelled", "returned"),
    ("order_returns", "return_reason"): ("size", "defect", "changed_mind", "other"),
}

# Declared required columns of the landed tables (32 declarations).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "brands": ("brand_id", "brand_code", "brand_name"),
    "stores": ("store_id", "store_name", "brand_id", "store_type"),
    "products": ("product_id", "brand_id", "sku", "category"),
    "customers": ("customer_id", "brand_id", "email", "loyalty_tier"),
    "order_headers": ("order_id", "customer_id", "store_id", "channel", "order_status",
                      "order_date"),
    "order_items": ("order_item_id", "order_id", "product_id"),
    "order_returns": ("return_id", "order_id", "order_item_id", "product_id", "return_reason"),
    "inventory": ("inventory_id", "store_id", "product_id"),
}

# Declared unique columns of the landed tables.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("brands", "brand_id"), ("brands", "brand_code"), ("stores", "store_id"),
    ("products", "product_id"), ("products", "sku"), ("customers", "customer_id"),
    ("order_headers", "order_id"), ("order_items", "order_item_id"),
    ("order_returns", "return_id"), ("inventory", "inventory_id"),
)

MONEY_TYPE = "decimal(10,2)"
DATE_TYPE = "date"

# Text columns that staging converts, with their target type.
TYPED_TEXT_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("stores", "opened_date", DATE_TYPE),
    ("products", "unit_price", MONEY_TYPE),
    ("products", "unit_cost", MONEY_TYPE),
    ("customers", "signup_date", DATE_TYPE),
    ("order_headers", "order_date", DATE_TYPE),
    ("order_items", "unit_price", MONEY_TYPE),
    ("order_items", "discount_amount", MONEY_TYPE),
    ("order_returns", "return_date", DATE_TYPE),
    ("order_returns", "return_amount", MONEY_TYPE),
    ("inventory", "snapshot_date", DATE_TYPE),
)

#: Tables whose keys may be broadcast once their number of rows has been counted. The others
#: grow with the business, so they are never counted for it.
DIMENSIONS = ("brands", "stores", "products")
