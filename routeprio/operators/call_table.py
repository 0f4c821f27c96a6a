"""A stored table of evaluated calls that takes every delivery once.

Deliveries repeat and arrive late, in any order and any batches.  The table is
keyed by ``call_id`` and partitioned by call date, so merging a batch reads and
writes only the dates it touches, and merging it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeprio import schemas
from routeprio.sources.store import VersionedTable, temporary

DATE = "call_date"


def call_table(spark: SparkSession, root: str, columns: list[str] = schemas.CALL_COLUMNS) -> VersionedTable:
    """The call table under ``root`` with the given columns, call_id and call_time among them, and the call date."""
    fields = [schemas.CALL_EVALS[name] for name in columns]
    return VersionedTable(spark, root, T.StructType([*fields, T.StructField(DATE, T.DateType())]), DATE)


def merge_calls(table: VersionedTable, batch: DataFrame) -> int:
    """Add the calls of ``batch`` that the table does not hold yet; returns the current version.

    Copies of a call are identical rows.  Only dates that get new calls are
    written anew, and nothing is committed if there are none.
    """
    columns = [name for name in table.schema.names if name != DATE]
    calls = batch.select(*columns).distinct().withColumn(DATE, F.to_date("call_time"))
    if not table.exists():
        return table.overwrite(calls)

    def on_days_of(frame: DataFrame) -> DataFrame:
        # At most one row a calendar day; as literals they select folders before anything is read.
        days = [row[0] for row in frame.select(DATE).distinct().collect()]
        touched = F.col(DATE).isin([day for day in days if day is not None])
        return table.read().where(touched | F.col(DATE).isNull() if None in days else touched)

    held = on_days_of(calls).select(F.col("call_id").alias("held_id"), F.col(DATE).alias("held_date"))
    unheld = calls.join(held, F.col("call_id").eqNullSafe(F.col("held_id")) & F.col(DATE).eqNullSafe(F.col("held_date")), "left_anti")
    with temporary(table.spark, unheld, "new_calls") as new_calls:
        if new_calls.isEmpty():
            return table.current_version()
        return table.replace_partitions(on_days_of(new_calls).unionByName(new_calls))
