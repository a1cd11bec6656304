"""Every job with reference SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from fundlake.plans import jobs
from fundlake.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, duck, sf01, name):
    got = getattr(jobs, name)(spark, sf01)
    ref = duck.execute(REFERENCE_SQL[name]).df()
    assert_same_rows(got, ref)
