"""Every job with reference SQL returns exactly what the SQL returns, on clean and dirty tables."""

import pytest

from petalcast.plans import sql as reference
from tests.compare import assert_same, data_dir
from tests.jobs import job


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference.names())
def test_matches_reference_sql(spark, name, dataset):
    tables = data_dir(dataset)
    assert_same(job(name)(spark, tables), tables, reference.reference_sql(name))
