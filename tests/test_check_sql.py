"""Every query that has an independent SQL statement agrees with it at sf0.01."""

from __future__ import annotations

import pytest

from inkwell.plans import jobs
from inkwell.plans.sql_checks import load_check_sql
from tests.compare import assert_same

CHECKS = load_check_sql()


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_sql(spark, sf_mid, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf_mid), sf_mid, CHECKS[name])


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    job = getattr(jobs, name)
    assert_same(job(spark, odd_dir), odd_dir, CHECKS[name])
