"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from marketmart import jobs
from marketmart.plans.reference_sql import QUERIES

from conftest import sample
import engines


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return sample(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return engines.duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_rows_as_reference_sql(spark, folder, duck, name):
    n_spark, n_duck, only_spark, only_duck = engines.diff(
        getattr(jobs, name)(spark, folder), duck, QUERIES[name])
    assert (n_spark, only_spark, only_duck) == (n_duck, [], [])
