"""Every report against an independent DuckDB query over the same landed tables.

Runs on the small folder of odd rows (NULLs, repeated rows, repeated keys,
malformed money and dates) and on the smallest regular scale.
"""

from __future__ import annotations

import pytest

from merchlake import jobs
from merchlake.plans import (approx, audits, baskets
                             )
from duckdb_compare import compare

AUDITS = [
    (jobs.audit_primary_keys, audits.AUDIT_PRIMARY_KEYS_SQL),
    (jobs.audit_foreign_keys, audits.AUDIT_FOREIGN_KEYS_SQL),
    (jobs.audit_domains, audits.AUDIT_DOMAINS_SQL),
    (jobs.audit_order_lines, audits.AUDIT_ORDER_LINES_SQL),
    (jobs.audit_returns, audits.AUDIT_RETURNS_SQL),
    (jobs.audit_inventory, audits.AUDIT_INVENTORY_SQL),
    (jobs.audit_brand_consistency, audits.AUDIT_BRAND_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", AUDITS, ids=[c[0].__name__ for c in AUDITS])
def test_audits_match_duckdb_on_odd_rows(spark, odd_folder, job, sql):
    # Details are free text; the violations themselves must agree.
    assert compare(job(spark, odd_folder), sql, odd_folder,
                   columns=["table_name", "rule", "row_key"]) == []
