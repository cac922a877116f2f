"""Plan checks: SQL-style jobs stay JVM-side and never window the whole log in one partition."""

from __future__ import annotations

import re

import pytest

from tripcast.plans import features, sessions, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sessions.repeated_session_lines, sessions.session_features])
def test_no_single_partition_window_over_the_log(spark, tiny_dir, job):
    """A window over log rows must be partitioned (by range bucket); unpartitioned ones only see bucket tables."""
    plan = _plan(job(spark, tiny_dir))
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if m and not m.group(1).strip():
            assert "_next_bucket" in line or "_bucket" in line


def test_session_scan_prunes_columns_and_pushes_filters(spark, tiny_dir):
    text = sessions.session_duration_stats(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [l for l in text.splitlines() if "FileScan parquet" in l and "user_sessions" in l]
    assert scan and all("action" not in l.split("ReadSchema")[-1] for l in scan)
    assert any("IsNotNull(user_id)" in l for l in scan)
