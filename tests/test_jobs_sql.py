"""Jobs that write (refresh, ingest, merge, backfill, streams) match their reference SQL."""

from __future__ import annotations

import pytest

from routeprio.plans import jobs
from routeprio.streaming import call_streams
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    pytest.param(jobs.refresh_agent_priorities, jobs.REFRESH_AGENT_PRIORITIES_SQL, id="refresh_agent_priorities"),
    pytest.param(jobs.refresh_stage_counts, jobs.REFRESH_STAGE_COUNTS_SQL, id="refresh_stage_counts"),
    pytest.param(jobs.priority_changes, jobs.PRIORITY_CHANGES_SQL, id="priority_changes"),
    pytest.param(jobs.daily_cold_start_backfill, jobs.DAILY_COLD_START_BACKFILL_SQL, id="daily_cold_start_backfill"),
    pytest.param(jobs.call_evals_ingest, jobs.CALL_EVALS_INGEST_SQL, id="call_evals_ingest"),
    pytest.param(jobs.incremental_call_merge, jobs.INCREMENTAL_CALL_MERGE_SQL, id="incremental_call_merge"),
    pytest.param(call_streams.streaming_unknown_callers, call_streams.STREAMING_UNKNOWN_CALLERS_SQL,
                 id="streaming_unknown_callers"),
    pytest.param(call_streams.streaming_daily_sensor_counts, call_streams.STREAMING_DAILY_SENSOR_COUNTS_SQL,
                 id="streaming_daily_sensor_counts"),
    pytest.param(call_streams.streaming_cold_start_candidates, call_streams.STREAMING_COLD_START_CANDIDATES_SQL,
                 id="streaming_cold_start_candidates"),
    pytest.param(call_streams.streaming_priority_updates, call_streams.STREAMING_PRIORITY_UPDATES_SQL,
                 id="streaming_priority_updates"),
]


@pytest.mark.parametrize("query,sql", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, query, sql):
    base_dir = request.getfixturevalue(folder)
    frame = query(spark, base_dir)
    assert_same_rows(frame.collect(), duckdb_rows(base_dir, sql), query.__name__)
