"""Every job that has reference SQL returns the same rows as that SQL."""

import pytest

from lojastar import jobs
from lojastar.oracle import ORACLE_SQL
from tests.compare import assert_same


# the filters that the reference SQL of a parametrised report states
PARAMETERS = {
    "dashboard_slice": {
        "first_date": "2025-03-01",
        "last_date": "2025-12-31",
        "regions": ("Sudeste", "Sul"),
        "categories": ("Eletrônicos", "Informática", "Celulares"),
    }
}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir, **PARAMETERS.get(name, {})), small_dir, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir, **PARAMETERS.get(name, {})), odd_dir, ORACLE_SQL[name])
