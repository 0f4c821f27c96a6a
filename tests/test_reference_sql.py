"""Every query that has reference SQL returns the same bag of rows as DuckDB running it.

Run over the sf0.01 tables and over the small odd tables, which hold NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from routeprio.plans import audits, calls, history, planning, priorities, profiles
from tests.compare import assert_same_rows, duckdb_rows

MODULES = (priorities, audits, profiles, calls, history, planning)


def _pairs():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                query = getattr(module, name, None)
                if callable(query):
                    yield pytest.param(query, getattr(module, attr), id=name)


PAIRS = list(_pairs())


@pytest.mark.parametrize("query,sql", PAIRS)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    base_dir = request.getfixturevalue(folder)
    frame = query(spark, base_dir)
    assert_same_rows(frame.collect(), duckdb_rows(base_dir, sql), query.__name__)
