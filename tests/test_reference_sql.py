"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.comparison import diff, duck
from tests.reference_cases import CASES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, tables_dir, con, name):
    job, sql, ordered = CASES[name]
    got = job(spark, tables_dir)
    rel = con.sql(sql)
    assert got.columns == [c[0] for c in rel.description]
    problems = diff(got.collect(), rel.fetchall(), ordered)
    assert not problems, problems
