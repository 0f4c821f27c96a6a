"""Hand-built rows for the unknown-agent backlog.

All rows are made up for the test.  The run date is 2024-01-30 and the
look-back starts after midnight on 2024-01-25.
"""

from __future__ import annotations

from datetime import date, datetime

from routeprio import schemas
from routeprio.plans import calls

AS_OF = date(2024, 1, 30)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.INPUTS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_backlog_reasons_and_daily_counts(spark, tmp_path):
    day1, day2 = datetime(2024, 1, 28, 9, 0), datetime(2024, 1, 29, 9, 0)
    rows = [
        (1, "41", day1, "TLS", 1, 1001, day1),          # staff with a skill row: cold start places it
        (2, "42", day1, "tls", 1, 1001, day1),          # staff without a skill row, sensor in lower case
        (2, "42", day1, "tls", 1, 1001, day1),          # the same call delivered twice
        (3, "42", day2, "TLS", 1, 1001, day2),
        (4, "SHARED", day1, "TLS", 1, 1001, day1),      # shared login without the staff prefix
        (5, "SHARED", day1, "TLS", 1, 1002, day1),
        (6, "SHARED", day2, "TLS", 1, 1002, day2),
        (7, None, day2, "TLS", 1, 1001, day2),          # no agent id at all
        (8, "43", datetime(2024, 1, 25, 0, 0), "TLS", 1, 1001, day1),  # at the cutoff: too old
        (9, "44", day1, "TLS", 0, 1001, day1),          # not flagged unknown
        (10, "45", day1, "IVR", 1, 1001, day1),         # another sensor
        (11, "46", day2, "TLS", 1, 1001, day2),         # staff whose only skill row has a NULL skill
    ]
    _write(spark, tmp_path, "call_evals", rows)
    _write(spark, tmp_path, "agent_skills", [("41", "NonFTTH_Fixe", "OR_FIXE"), ("46", "FTTH", None)])

    def order(row):
        return (row[0] or "", row[2])

    got = sorted((tuple(r) for r in calls.unknown_agent_backlog(spark, str(tmp_path), as_of=AS_OF).collect()),
                 key=order)
    assert got == sorted([
        ("42", "no_skill_row", day1.date(), 1),
        ("42", "no_skill_row", day2.date(), 1),
        ("SHARED", "no_staff_prefix", day1.date(), 2),
        ("SHARED", "no_staff_prefix", day2.date(), 1),
        (None, "no_staff_prefix", day2.date(), 1),
    ], key=order)
