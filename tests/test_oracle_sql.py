"""Every job with reference SQL returns the same bag of rows as the SQL."""

import pytest

from encore.plans import followers, histories, jobs, refresh, streams
from encore.plans import sql as reference_sql
from tests.compare import assert_same_bag, data_dir, spark_rows, sql_rows


def job(name):
    for module in (jobs, followers, streams, refresh, histories):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    actual = spark_rows(job(name)(spark, base))
    expected = sql_rows(base, reference_sql.load(name))
    assert_same_bag(actual, expected)
