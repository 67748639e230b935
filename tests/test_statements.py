"""Spark jobs against their plain-SQL statements run by DuckDB."""

import pytest

from leadforge import jobs
from leadforge.statements import STATEMENTS
from helpers import duck_rows, spark_rows


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_statement_matches_job(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, path)
    assert spark_rows(df) == duck_rows(path, STATEMENTS[name], df.columns)
