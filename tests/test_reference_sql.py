"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from tidyseries import catalog
from tidyseries.oracles import reference_sql

from tests.compare import assert_same_rows
from tests.conftest import data_root

SQL = reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    df = getattr(catalog, name)(spark, data_dir)
    assert_same_rows(df, data_dir, SQL[name])
