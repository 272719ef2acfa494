"""Each named query against its DuckDB reference SQL, on two table sets.

The reference SQL states what a query returns in plain SQL, independently of
the Spark plan; ``odd`` holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerkit.plans import queries
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark, sql_names, sql_text

NAMES = [n for n in sql_names() if hasattr(queries, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["mid", "odd"])
def test_query_matches_reference_sql(spark, sf_mid, odd_dir, name, which):
    folder = sf_mid if which == "mid" else odd_dir
    df = getattr(queries, name)(spark, folder)
    expected = rows_of_duck(duck(folder), sql_text(name))
    got = rows_of_spark(df)
    assert_same(got, expected, f"{name}@{which}")
