"""Each report against its reference SQL in DuckDB, on the small and the odd tables."""

from __future__ import annotations

import pytest

from matterlens.plans import reports
from tests.conftest import ODD, SMALL, assert_same_rows, duck_rows

NAMES = sorted(reports.REFERENCE_SQL)


@pytest.mark.parametrize("source", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, name, source):
    names, expected = duck_rows(reports.REFERENCE_SQL[name], source)
    df = getattr(reports, name)(spark, source)
    assert_same_rows(df, names, expected)
