"""Structured Streaming jobs over evaluated-call deliveries.

Deliveries arrive as Parquet files, in any order: calls come days late, and a
delivery may repeat at any time.  Each micro-batch is merged into a stored table
that takes every call once, so results depend neither on the order of arrival
nor on how files are cut into batches.  A batch replayed after a failure finds
its calls stored and adds nothing.  No streaming state is held, and a batch
writes only the dates it has new calls of, so that any number of batches leaves one
folder a date; a report reads the stored table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeprio import schemas
from routeprio.functions.labels import is_staff, is_unknown_call, unit_of_line
from routeprio.operators import scoring as ops
from routeprio.operators.call_table import call_table, merge_calls
from routeprio.operators.cold_start import skill_only_priorities
from routeprio.operators.publish import stamp
from routeprio.operators.relational import null_aware_anti_join
from routeprio.plans.reference_sql import LIVE_CTES, UNIT_OF_LINE, with_ctes
from routeprio.policy import DEFAULT_POLICY, Policy
from routeprio.sources.store import VersionedTable, run_folder, temporary
from routeprio.sources.tables import Inputs, load_inputs, table_path

#: A stream keeps so many versions of its table, for readers that are still busy with an older one.
KEPT_VERSIONS = 10


def call_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The call deliveries under ``base_dir`` as a stream with the declared schema."""
    path = table_path(base_dir, "call_evals")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schemas.CALL_EVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    # A single file: watch its folder and keep only that file name.
    return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(str(hadoop_path.getParent()))


def _run(stream: DataFrame, table: VersionedTable, checkpoint: str,
         save: Callable[[VersionedTable, DataFrame], object]) -> DataFrame:
    """Process what has arrived, micro-batch by micro-batch, and return the stored table."""
    query = (stream.writeStream.foreachBatch(lambda frame, _: save(table, frame))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read() if table.exists() else stream.sparkSession.createDataFrame([], table.schema)


def _merge(table: VersionedTable, batch: DataFrame) -> None:
    merge_calls(table, batch)
    table.clean_up(KEPT_VERSIONS)


def streaming_unknown_callers(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                              root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Agents whose TLS calls the evaluator flags unknown, kept current as calls arrive.

    ``root`` holds the checkpoint and the result; passing the same root again
    resumes where the last run stopped.
    """
    root = root or run_folder(spark, "streams/unknown_callers")
    flagged = call_stream(spark, base_dir, max_files_per_trigger).where(is_unknown_call(policy))
    table = call_table(spark, f"{root}/table", ["call_id", "agent_id", "call_time"])
    return _run(flagged, table, f"{root}/checkpoint", _merge).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("call_time").alias("first_call_time"),
        F.max("call_time").alias("last_call_time"))


STREAMING_UNKNOWN_CALLERS_SQL = """
SELECT agent_id, count(DISTINCT call_id) AS calls, min(call_time) AS first_call_time, max(call_time) AS last_call_time
FROM call_evals WHERE upper(sensor_key) = 'TLS' AND unknown_agent = 1 GROUP BY agent_id"""


def streaming_daily_sensor_counts(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                                  root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-day call counts by sensor, late arrivals counted on their call date."""
    root = root or run_folder(spark, "streams/daily_sensor_counts")
    table = call_table(spark, f"{root}/table", ["call_id", "call_time", "sensor_key", "unknown_agent"])
    calls = _run(call_stream(spark, base_dir, max_files_per_trigger), table, f"{root}/checkpoint", _merge)
    return calls.groupBy("call_date", F.upper("sensor_key").alias("sensor")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.coalesce(F.col("unknown_agent") == policy.unknown_flag, F.lit(False))).alias("unknown_calls"))


STREAMING_DAILY_SENSOR_COUNTS_SQL = """
SELECT CAST(call_time AS DATE) AS call_date, upper(sensor_key) AS sensor, count(DISTINCT call_id) AS calls,
       count(DISTINCT call_id) FILTER (WHERE unknown_agent = 1) AS unknown_calls
FROM call_evals GROUP BY CAST(call_time AS DATE), upper(sensor_key)"""


def flagged_candidate_calls(calls: DataFrame, inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``agent_id`` and ``call_time`` of flagged calls of staff who have skills but no live score."""
    skilled_staff = inputs.agent_skills.where(is_staff("agent_id", policy)).select("agent_id").distinct()
    eligible = null_aware_anti_join(skilled_staff, ops.live_scores(inputs, policy), "agent_id")
    flagged = calls.where(is_staff("agent_id", policy) & is_unknown_call(policy)).select("agent_id", "call_time")
    return flagged.join(eligible, "agent_id", "left_semi")


def streaming_cold_start_candidates(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                                    root: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Staff agents with skills but no live score, detected as their flagged calls arrive.

    The eligible agents are a static frame joined to each micro-batch.  The table
    holds one row an agent and is written anew only if a batch brings an agent or an earlier call.
    """
    root = root or run_folder(spark, "streams/cold_start_candidates")
    inputs = load_inputs(spark, base_dir)
    flagged = flagged_candidate_calls(call_stream(spark, base_dir, max_files_per_trigger), inputs, policy)
    table = VersionedTable(spark, f"{root}/table", T.StructType(
        [schemas.CALL_EVALS["agent_id"], T.StructField("first_flagged_at", T.TimestampNTZType())]))

    def save(table: VersionedTable, frame: DataFrame) -> None:
        found = frame.groupBy("agent_id").agg(F.min("call_time").alias("first_flagged_at"))
        if table.exists():
            held = table.read()
            known = held.select(F.col("agent_id").alias("_held"), F.col("first_flagged_at").alias("_since"))
            if found.join(known, (F.col("agent_id") == F.col("_held")) & (F.col("_since") <= F.col("first_flagged_at")),
                          "left_anti").isEmpty():
                return
            found = held.unionByName(found).groupBy("agent_id").agg(F.min("first_flagged_at").alias("first_flagged_at"))
        table.overwrite(found)
        table.clean_up(KEPT_VERSIONS)

    return _run(flagged, table, f"{root}/checkpoint", save)


STREAMING_COLD_START_CANDIDATES_SQL = with_ctes(LIVE_CTES, """
SELECT agent_id, min(call_time) AS first_flagged_at FROM call_evals
WHERE starts_with(agent_id, '4') AND upper(sensor_key) = 'TLS' AND unknown_agent = 1
  AND agent_id IN (SELECT agent_id FROM agent_skills)
  AND agent_id NOT IN (SELECT agent_id FROM ams)
GROUP BY agent_id""")


#: The priority table is stored in so many parts by agent; an update writes only those of its agents.
PARTS = 64


def streaming_priority_updates(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                               root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The priority table, in which unknown agents get their skill-only priorities as soon as a flagged call arrives.

    They replace all routed rows of the agent at once: each micro-batch commits one
    new version.  Rows placed so are marked in the stored table, so that an
    agent is placed once, however often they call and whatever batch is run again.
    """
    root = root or run_folder(spark, "streams/priority_updates")
    inputs = load_inputs(spark, base_dir)
    table = VersionedTable(spark, f"{root}/table", T.StructType(
        [*schemas.AGENT_PRIORITIES, T.StructField("placed", T.BooleanType()), T.StructField("part", T.IntegerType())]), "part")

    def stored(rows: DataFrame, placed: bool) -> DataFrame:
        return rows.select(*schemas.PRIORITY_COLUMNS, F.lit(placed).alias("placed"),
                           F.pmod(F.xxhash64("agent_id"), F.lit(PARTS)).cast("int").alias("part"))

    def save(table: VersionedTable, calls: DataFrame) -> None:
        known = table.read().where("placed").select("agent_id")
        with temporary(spark, calls.select("agent_id").distinct().join(known, "agent_id", "left_anti"), "found") as found:
            if found.isEmpty():
                return
            skills = inputs.agent_skills.join(found, "agent_id", "left_semi").withColumn("unit_name", unit_of_line("line", policy))
            fresh = stamp(skill_only_priorities(skills, inputs.vdn_routes, policy), inputs, policy)
            # At most PARTS numbers; as literals they select folders before anything is read.
            parts = [row["part"] for row in stored(fresh, True).select("part").distinct().collect()]
            held = table.read().where(F.col("part").isin(parts))
            replaced = found.select(F.col("agent_id").alias("_found"))
            kept = held.join(replaced, (F.col("agent_id") == F.col("_found")) & F.col("vdn").isNotNull(), "left_anti")
            table.replace_partitions(kept.unionByName(stored(fresh, True)))
        table.clean_up(KEPT_VERSIONS)

    if not table.exists():
        table.overwrite(stored(inputs.agent_priorities, False))
    flagged = flagged_candidate_calls(call_stream(spark, base_dir, max_files_per_trigger), inputs, policy)
    return _run(flagged, table, f"{root}/checkpoint", save).select(*schemas.PRIORITY_COLUMNS)


STREAMING_PRIORITY_UPDATES_SQL = with_ctes(LIVE_CTES + """,
found AS (SELECT DISTINCT agent_id FROM call_evals
          WHERE starts_with(agent_id, '4') AND upper(sensor_key) = 'TLS' AND unknown_agent = 1
            AND agent_id IN (SELECT agent_id FROM agent_skills) AND agent_id NOT IN (SELECT agent_id FROM ams)),
placed AS (SELECT k.agent_id, r.vdn, min(CASE upper(k.line) || '/' || upper(k.skill)
             WHEN 'FTTH/TLV_FTTH' THEN 1 WHEN 'NONFTTH_MOBILE/OR_MOBILE' THEN 1 WHEN 'NONFTTH_MOBILE/ARGENT_MOBILE' THEN 2
             WHEN 'NONFTTH_MOBILE/METAL_MOBILE' THEN 3 WHEN 'NONFTTH_FIXE/OR_FIXE' THEN 1 WHEN 'NONFTTH_FIXE/ARGENT_FIXE' THEN 2
             WHEN 'NONFTTH_FIXE/METAL_FIXE' THEN 3 END) AS priority
           FROM agent_skills k JOIN found USING (agent_id)
           LEFT JOIN vdn_routes r ON upper(r.unit_name) = upper(""" + UNIT_OF_LINE.format(l="k.line") + """) GROUP BY ALL)""", """
SELECT * FROM agent_priorities WHERE vdn IS NULL OR agent_id NOT IN (SELECT agent_id FROM found)
UNION ALL
SELECT agent_id, NULL, CAST(priority AS INTEGER), (SELECT t FROM latest), 'default', vdn FROM placed""")
