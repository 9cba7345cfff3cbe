"""Loading jobs that plain SQL can state agree with DuckDB."""

import pytest

from commitlake import oracles
from commitlake.plans import loading
from commitlake.plans.loading_sql import SQL
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb(spark, name, folder):
    base = data_dir(folder)
    assert_same(getattr(loading, name)(spark, base), base, oracles.all_sql()[name])
