"""Relational helpers whose SQL meaning is easy to get wrong in Spark.

* ``latest_time`` / ``latest_rows``: the global maximum timestamp as a scalar
  subquery, computed once per plan and inlined as a literal.
* ``null_aware_anti_join``: SQL ``NOT IN (subquery)``.  Spark plans that as a
  broadcast null-aware join that cannot fall back to a shuffle; here it is a
  plain ``left_anti`` join (shuffle or broadcast, chosen by size) guarded by a
  scalar "does the right side hold a NULL key" test.
* ``dealt_out``: a number of partitions that is kept where few bytes become many rows.
* ``delete_where``: SQL ``DELETE`` keeps rows where the predicate is FALSE *or*
  NULL, which ``where(~pred)`` would drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_time(frame: DataFrame, ts: str) -> Column:
    """The greatest non-NULL value of ``ts`` as a scalar subquery (NULL if none)."""
    return frame.select(F.max(ts)).scalar()


def latest_rows(frame: DataFrame, ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the global maximum; repeats kept."""
    return frame.where(F.col(ts) == latest_time(frame, ts))


def null_aware_anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is not IN ``right.key`` with SQL semantics.

    A NULL on the right empties the result, a NULL left key never qualifies and
    an empty right side keeps every row.  Duplicate right keys are removed with a
    map-side partial aggregate before the shuffle, so a hot key costs nothing.
    """
    right_keys = right.select(key)
    right_rows = right_keys.select(F.count(F.lit(1))).scalar()
    right_nulls = right_keys.select(F.count_if(F.col(key).isNull())).scalar()
    distinct_keys = right_keys.where(F.col(key).isNotNull()).distinct()
    kept = left.join(distinct_keys, key, "left_anti")
    return kept.where((right_nulls == 0) & (F.col(key).isNotNull() | (right_rows == 0)))


def tasks_for(table: DataFrame, rows: int) -> int:
    """How many tasks get at most ``rows`` rows of a stored table each; Parquet files know their row counts."""
    return -(-table.count() // rows)


def dealt_out(rows: DataFrame, *keys: str, tasks: int = 0) -> DataFrame:
    """``rows`` partitioned by ``keys`` into as many partitions as ``spark.sql.shuffle.partitions`` says, or ``tasks`` if that is more.

    Spark merges the partitions of its own shuffles up to a size in compressed bytes.
    Where short, repetitive rows are sorted, grouped or multiplied next, so few
    bytes need gigabytes of a task's memory; a number that is asked for is kept.
    """
    return rows.repartition(max(tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def delete_where(frame: DataFrame, predicate: Column) -> DataFrame:
    """Rows that an SQL ``DELETE ... WHERE predicate`` would leave in place."""
    return frame.where(~F.coalesce(predicate, F.lit(False)))

