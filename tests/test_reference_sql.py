"""Every query with a SQL statement of its result matches that statement."""

import os

import pytest

from bizregister.plans import jobs
from bizregister.plans.reference_sql import BY_QUERY
from compare import compare

# These read their input in another form: CSV, catalog tables, a partitioned target.
NEEDS_PREPARED_INPUT = {"read_regions_csv", "read_regions_table", "publish_period"}
QUERIES = sorted(set(BY_QUERY) - NEEDS_PREPARED_INPUT)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    extra, missing = compare(getattr(jobs, name)(spark, folder), BY_QUERY[name], folder)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
