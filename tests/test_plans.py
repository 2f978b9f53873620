"""Physical plans of the core jobs: no single-partition step over points, filters at the scan."""

import os
import re

import pytest

from pathframe.plans import fixes


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [fixes.trajectory_summary, fixes.feature_table, fixes.sequence_table])
def test_no_single_partition_exchange(spark, tables, job):
    plan = _plan(job(spark, tables))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only one partial-aggregate row per partition may gather in one place.
            assert "HashAggregate(keys=[]" in lines[i + 1] and "partial_" in lines[i + 1], line
    for line in lines:
        if re.search(r"\bWindow \[", line):
            # Every window over points is partitioned by the entity and day at least.
            assert re.search(r"\], \[plate#\d+L?, date#\d+", line), line


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = _plan(fixes.trajectory_summary(spark, tables))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l or "Scan parquet" in l]
    assert scan and all("PushedFilters: [" in l and "IsNotNull(plate)" in l for l in scan)
    assert all("received_at" not in l.split("ReadSchema:")[-1] for l in scan)
