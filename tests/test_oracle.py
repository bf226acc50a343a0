"""Every job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest
from frames import diff, duck, rows_of, spark_rows

from newsloom.oracle import ORACLE_SQL
from newsloom.plans import jobs


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf001, con, name):
    cols, got = spark_rows(getattr(jobs, name)(spark, sf001))
    expected = rows_of(con.execute(ORACLE_SQL[name]).df(), cols)
    assert expected == got, diff(expected, got)
