"""Results do not depend on the number of shuffle partitions."""

import os

import pytest

from huarache import jobs

JOBS = ["shopper_spend_summary", "assign_surrogate_keys", "stock_audit_log", "dead_stock", "multi_branch_customers"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_with_one_or_many_partitions(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(repr(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
