"""Every query with DuckDB SQL gives the same rows as that SQL, on the regular and the odd tables."""

import duckdb
import pytest

from paylens.plans import jobs, statements
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TABLES = ("txn_messages", "txn_raw", "group_commits", "metric_docs")


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(statements.SQL))
def test_query_matches_sql(spark, name, scale):
    root = data_dir(scale)
    actual = getattr(jobs, name)(spark, root).collect()
    expected = duck(root).execute(statements.SQL[name]).fetchall()
    assert_same_rows(actual, expected)
