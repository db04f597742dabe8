"""Reusable relational building blocks: version resolution, size-checked joins, merges."""

from merchlake.operators.versions import latest_by, distinct_rows
from merchlake.operators.joins import broadcast_if_small

__all__ = ["latest_by", "distinct_rows", "broadcast_if_small"]
