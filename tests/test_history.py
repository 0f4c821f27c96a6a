"""Priority history read back from the versions of a priority table."""

from __future__ import annotations

from datetime import datetime

import pytest

from routeprio.plans import jobs


def test_history_needs_a_run(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.agent_priority_history(spark, str(tmp_path), runs=0)


def test_history_of_hand_built_versions(spark, tmp_path):
    # Made-up priority rows: agent 7 is missing from version 2, and its
    # agent-wide row (no VDN) is not part of the routed history.
    from routeprio import schemas
    from routeprio.sources.store import VersionedTable

    at = datetime(2024, 1, 1)
    versions = [
        [("7", None, 2, at, "default", 1001), ("7", None, 1, at, "default", 1001),
         ("8", None, 3, at, "default", 1002), ("7", None, 0, at, "default", None)],
        [("8", None, 4, at, "default", 1002)],
        [("7", None, 0, at, "default", 1001), ("8", None, 4, at, "default", 1002)],
    ]
    root = str(tmp_path / "priorities")
    table = VersionedTable(spark, root, schemas.AGENT_PRIORITIES)
    for rows in versions:
        table.overwrite(spark.createDataFrame(rows, schemas.AGENT_PRIORITIES))

    got = {tuple(r) for r in jobs.agent_priority_history(spark, root, runs=3).collect()}
    assert got == {("7", 1001, 1, 1, None), ("8", 1002, 1, 3, None), ("8", 1002, 2, 4, 3),
                   ("7", 1001, 3, 0, None), ("8", 1002, 3, 4, 4)}
    latest_two = {tuple(r) for r in jobs.agent_priority_history(spark, root, runs=2).collect()}
    assert latest_two == {("8", 1002, 2, 4, None), ("7", 1001, 3, 0, None), ("8", 1002, 3, 4, 4)}
