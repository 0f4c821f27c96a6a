"""Batch jobs that write: the priority refresh, stage snapshots, call ingest and merge.

Every job writes through ``VersionedTable`` under a folder of the session's
shared work root (``spark.checkpoint.dir``) unless the caller names one, so a
stopped run never leaves a half-written table behind and a rerun is safe.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from routeprio import schemas
from routeprio.functions.labels import is_unknown_call, last_lookback_day
from routeprio.operators import changes as change_ops
from routeprio.operators import cold_start as cold_ops
from routeprio.operators import publish as publish_ops
from routeprio.operators import scoring as ops
from routeprio.operators.call_table import DATE, call_table, merge_calls
from routeprio.plans.calls import distinct_calls
from routeprio.plans.reference_sql import FRESH_CTES, LIVE_CTES, UNIT_OF_LINE, with_ctes
from routeprio.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from routeprio.sources.named_table import NamedTable
from routeprio.sources.store import VersionedTable, run_folder, temporary
from routeprio.sources.tables import Inputs, load_inputs, read_table

# --- the refresh --------------------------------------------------------------


@dataclass
class RefreshReport:
    """Where a refresh published and how many rows each stage produced."""

    table_root: str
    version: int
    stage_rows: dict[str, int] = field(default_factory=dict)


def _counted(frame: DataFrame, name: str, observations: dict[str, Observation]) -> DataFrame:
    """Count ``frame``'s rows while the job runs, without an extra pass over the data."""
    observation = Observation(name)
    observations[name] = observation
    return frame.observe(observation, F.count(F.lit(1)).alias("rows"))


def _rows(frame: DataFrame, observation: Observation) -> int:
    """The observed count, or a fresh one where the optimizer left the counted step out of the job."""
    try:
        return int(observation.get["rows"])
    except Exception:  # Spark has no error of its own for a metric that was never gathered
        return frame.count()


def _write_refreshed(inputs: Inputs, current: DataFrame, as_of: date, policy: Policy,
                     write: Callable[[DataFrame], Any]) -> tuple[Any, dict[str, int]]:
    """Write the priority table that follows ``current``; returns what ``write`` does, and each stage's rows."""
    spark = inputs.spark
    observations: dict[str, Observation] = {}
    frames: dict[str, DataFrame] = {}

    def counted(frame: DataFrame, name: str) -> DataFrame:
        frames[name] = frame
        return _counted(frame, name, observations)

    live_scores = counted(ops.active_model_scores(inputs, policy), "active_model_scores")
    with temporary(spark, live_scores, "live_scores") as live:
        scored_rows = counted(ops.with_fallback(ops.with_matrix_priority(
            ops.borrowed_rows(live, inputs.agent_skills, inputs.vdn_routes, policy), policy), policy), "scored_priorities")
        unknown = counted(cold_ops.unknown_agents(inputs, as_of, policy, live=live), "unknown_agents")
        cold = counted(cold_ops.skill_only_priorities(unknown, inputs.vdn_routes, policy), "cold_start_priorities")
        fresh = counted(publish_ops.fresh_priority_rows(inputs, as_of, policy, scored=scored_rows, cold=cold),
                        "fresh_priority_rows")
        table = counted(publish_ops.next_priority_table(current, fresh, policy), "agent_priorities")
        written = write(table)
        return written, {name: _rows(frames[name], observation) for name, observation in observations.items()}


def refresh(inputs: Inputs, target_root: str, as_of: date, policy: Policy = DEFAULT_POLICY, redo: bool = False) -> RefreshReport:
    """Recompute every priority and publish the new priority table under ``target_root``.

    ``inputs`` come from a folder (``load_inputs``), from catalogue tables
    (``Inputs.from_tables``) or as DataFrames.  All seven are checked against
    their declared schemas first, so a missing or mistyped feed stops the job
    before any work.  The current table is the newest committed version under
    ``target_root``, or, before the first refresh, the input ``agent_priorities``.

    With ``redo``, the newest version is the result of a refresh gone wrong, for
    example on a broken feed: the run starts from what that one had started
    from, so that nothing of it stays.  Doing so again gives the same table.

    The commit is the last step: whatever fails before it leaves the current
    table in place, and if another writer has published since this run read the
    table, the run fails with ``CommitConflict`` and can be repeated.
    """
    for name in schemas.INPUTS:
        inputs.table(name)
    store = VersionedTable(inputs.spark, target_root, schemas.AGENT_PRIORITIES)
    newest = store.current_version()
    if redo and newest is None:
        raise ValueError(f"no refresh to redo under {target_root}")
    base = store.base_of(newest) if redo else newest
    current = store.read(base) if base else inputs.agent_priorities
    written, counts = _write_refreshed(inputs, current, as_of, policy, store.write)
    return RefreshReport(target_root, store.commit(written, newest, base or 0), counts)


def refresh_changed(inputs: Inputs, target_root: str, as_of: date, policy: Policy = DEFAULT_POLICY) -> int:
    """``refresh``, but priorities are computed only for agents whose inputs changed since the last such run.

    The others keep what that run stored for them beside the priority table.
    The published table is the one ``refresh`` would publish; returns its version.
    """
    spark = inputs.spark
    for name in schemas.INPUTS:
        inputs.table(name)
    store = VersionedTable(spark, target_root, schemas.AGENT_PRIORITIES)
    kept = VersionedTable(spark, f"{target_root.rstrip('/')}/_agents", change_ops.STATE)
    newest, known = store.current_version(), kept.current_version()
    current = inputs.agent_priorities if newest is None else store.read(newest)
    with temporary(spark, ops.active_model_scores(inputs, policy), "live_scores") as live:
        setup = change_ops.setup_digest(inputs, live, policy)
        with temporary(spark, change_ops.agent_digests(inputs, live, as_of, policy), "digests") as agents:
            before = kept.read(known) if known else spark.createDataFrame([], change_ops.STATE)
            same = before.where(F.col("setup") == setup).join(agents, ["agent_id", "digest"], "left_semi")
            changed = agents.join(same, "agent_id", "left_anti")
            rows = change_ops.rows_of_agents(inputs, live, changed, policy).groupBy("agent_id").agg(
                F.collect_list(F.struct("priority", "vdn")).alias("rows"))
            renewed = changed.join(rows, "agent_id", "left").withColumn("setup", F.lit(setup))
            kept.commit(kept.write(same.select(*change_ops.STATE.names).union(renewed.select(*change_ops.STATE.names))), known)
        # Rows without an agent, of live models without scores, are few and always computed.
        nobody = ops.with_fallback(ops.with_matrix_priority(ops.borrowed_rows(
            live.where("agent_id is null"), inputs.agent_skills, inputs.vdn_routes, policy), policy), policy)
        fresh = kept.read().select("agent_id", F.inline("rows")).union(nobody.select("agent_id", "priority", "vdn").distinct())
        table = publish_ops.next_priority_table(current, publish_ops.stamp(fresh, inputs, policy), policy)
        version = store.commit(store.write(table), newest, newest or 0)
    kept.clean_up(2)
    return version


def refresh_tables(spark: SparkSession, names: dict[str, str], as_of: date, policy: Policy = DEFAULT_POLICY) -> dict[str, int]:
    """Refresh the live priority table of a catalogue under its own name; returns each stage's rows.

    ``names`` maps the seven inputs to their tables; ``agent_priorities`` is read
    and replaced.  Whoever reads it by name sees the old rows or the new ones.  If it
    changed while the run worked, the run fails with ``CommitConflict`` and leaves it as it is.
    """
    if as_of is None:
        raise ValueError("a refresh needs a run date")
    missing = set(schemas.INPUTS) - set(names)
    if missing:
        raise ValueError(f"no table named for {sorted(missing)}")
    target = NamedTable(spark, names["agent_priorities"])
    state = target.state()
    inputs = Inputs.from_tables(spark, names)
    folder, counts = _write_refreshed(inputs, inputs.agent_priorities, as_of, policy, target.write)
    target.switch(folder, state)
    return counts


def refresh_agent_priorities(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                             policy: Policy = DEFAULT_POLICY, target_root: str | None = None) -> DataFrame:
    """Run the whole refresh and return the published priority table."""
    root = target_root or run_folder(spark, "agent_priorities")
    report = refresh(load_inputs(spark, base_dir), root, as_of, policy)
    return VersionedTable(spark, report.table_root, schemas.AGENT_PRIORITIES).read(report.version)


REFRESH_AGENT_PRIORITIES_SQL = with_ctes(FRESH_CTES, """
SELECT * FROM agent_priorities WHERE vdn IS NULL
UNION ALL
SELECT * FROM fresh WHERE NOT coalesce(agent_id IN ('-1', '!') AND vdn IS NOT NULL, false)""")


def refresh_stage_counts(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                         policy: Policy = DEFAULT_POLICY, target_root: str | None = None) -> DataFrame:
    """Run the whole refresh and return the row count of each of its stages, in run order.

    The counts are observed metrics gathered while the refresh job runs, so they
    cost no extra pass over the data; a truncated feed or an empty stage shows
    up here before routing reads the new table.  Like any metric gathered inside
    a job, a stage that Spark re-executes after losing an executor may be
    counted again, so treat a count as an alert signal; the published table
    itself is exact.
    """
    root = target_root or run_folder(spark, "agent_priorities")
    report = refresh(load_inputs(spark, base_dir), root, as_of, policy)
    rows = [(step, stage, count) for step, (stage, count) in enumerate(report.stage_rows.items())]
    return spark.createDataFrame(rows, "step INT, stage STRING, rows BIGINT")


REFRESH_STAGE_COUNTS_SQL = with_ctes(FRESH_CTES + """,
published AS (SELECT * FROM agent_priorities WHERE vdn IS NULL
              UNION ALL SELECT * FROM fresh WHERE NOT coalesce(agent_id IN ('-1', '!') AND vdn IS NOT NULL, false))""",
"""
SELECT 0 AS step, 'active_model_scores' AS stage, count(*) AS rows FROM ams
UNION ALL SELECT 1, 'scored_priorities', count(*) FROM sp
UNION ALL SELECT 2, 'unknown_agents', count(*) FROM unknown
UNION ALL SELECT 3, 'cold_start_priorities', count(*) FROM cold
UNION ALL SELECT 4, 'fresh_priority_rows', count(*) FROM fresh
UNION ALL SELECT 5, 'agent_priorities', count(*) FROM published""")


def priority_changes(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per agent and routed VDN: the old and new best priority and the kind of change."""
    inputs = load_inputs(spark, base_dir)
    old = inputs.agent_priorities
    new = publish_ops.next_priority_table(old, publish_ops.fresh_priority_rows(inputs, as_of, policy), policy)

    def best(frame: DataFrame, prefix: str) -> DataFrame:
        return (frame.where(F.col("vdn").isNotNull()).groupBy("agent_id", "vdn")
                .agg(F.min("virtual_priority").alias(f"{prefix}_priority"))
                .select(F.col("agent_id").alias(f"_{prefix}_agent"), F.col("vdn").alias(f"_{prefix}_vdn"),
                        f"{prefix}_priority", F.lit(True).alias(f"_{prefix}")))

    before, after = best(old, "old"), best(new, "new")
    keys = F.col("_old_agent").eqNullSafe(F.col("_new_agent")) & (F.col("_old_vdn") == F.col("_new_vdn"))
    joined = before.join(after, keys, "full")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(F.col("old_priority").eqNullSafe(F.col("new_priority")), F.lit("same"))
              .otherwise(F.lit("changed")))
    return joined.select(F.when(F.col("_old").isNotNull(), F.col("_old_agent"))
                         .otherwise(F.col("_new_agent")).alias("agent_id"),
                         F.coalesce("_old_vdn", "_new_vdn").alias("vdn"),
                         "old_priority", "new_priority", change.alias("change"))


PRIORITY_CHANGES_SQL = with_ctes(FRESH_CTES + """,
published AS (SELECT * FROM agent_priorities WHERE vdn IS NULL
              UNION ALL SELECT * FROM fresh WHERE NOT coalesce(agent_id IN ('-1', '!') AND vdn IS NOT NULL, false)),
o AS (SELECT agent_id, vdn, min(virtual_priority) AS p FROM agent_priorities WHERE vdn IS NOT NULL
      GROUP BY agent_id, vdn),
n AS (SELECT agent_id, vdn, min(virtual_priority) AS p FROM published WHERE vdn IS NOT NULL GROUP BY agent_id, vdn)""",
"""
SELECT coalesce(o.agent_id, n.agent_id) AS agent_id, coalesce(o.vdn, n.vdn) AS vdn,
       o.p AS old_priority, n.p AS new_priority,
       CASE WHEN o.vdn IS NULL THEN 'added' WHEN n.vdn IS NULL THEN 'removed'
            WHEN o.p IS NOT DISTINCT FROM n.p THEN 'same' ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.agent_id IS NOT DISTINCT FROM n.agent_id AND o.vdn = n.vdn""")


# --- stage snapshots --------------------------------------------------------------


def stage_snapshot_tables(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                          policy: Policy = DEFAULT_POLICY, root: str | None = None) -> DataFrame:
    """Write each refresh stage as a named table and return (stage, path, rows).

    Each stage after the first is computed from the *written* table of the stage
    before it, so the lineage is cut at every stage: a lost executor recomputes
    one stage, not the refresh, and every table can be inspected afterwards.
    """
    root = root or run_folder(spark, "stages")
    inputs = load_inputs(spark, base_dir)
    written: list[tuple[str, str]] = []

    def save(name: str, frame: DataFrame) -> DataFrame:
        table = VersionedTable(spark, f"{root}/{name}")
        table.overwrite(frame)
        written.append((name, table.root))
        return table.read()

    save("latest_snapshot_units", ops.latest_snapshot_units(inputs))
    save("active_models", ops.active_models(inputs, policy))
    live = save("active_model_scores", ops.active_model_scores(inputs, policy))
    borrowed = save("ftth_skill_borrowing",
                    ops.borrowed_rows(live, inputs.agent_skills, inputs.vdn_routes, policy))
    matrix = save("matrix_priority", ops.with_matrix_priority(borrowed, policy))
    scored = save("scored_priorities", ops.with_fallback(matrix, policy))
    unknown = save("unknown_agents", cold_ops.unknown_agents(inputs, as_of, policy, live=live))
    cold = save("cold_start_priorities", cold_ops.skill_only_priorities(unknown, inputs.vdn_routes, policy))
    save("fresh_priority_rows", publish_ops.fresh_priority_rows(inputs, as_of, policy, scored=scored, cold=cold))

    summary = None
    for order, (name, path) in enumerate(written):
        counted = VersionedTable(spark, path).read().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(order).alias("step"), F.lit(name).alias("stage"), F.lit(path).alias("table_root"), "rows")
        summary = counted if summary is None else summary.unionByName(counted)
    return summary


# --- priority history -------------------------------------------------------------


def agent_priority_history(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """Per agent and routed VDN, the best priority each of the last ``runs`` refreshes published.

    Reads the last ``runs`` committed versions of the priority table under
    ``root``.  ``previous_priority`` is the pair's priority in the version before
    (NULL if it was not routed then, or for the oldest version read), so a
    reader sees how routing moved.

    All versions are unioned first and reduced by one aggregate on
    (agent, VDN, version); the window that follows holds at most ``runs`` rows
    per pair.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    table = VersionedTable(spark, root, schemas.AGENT_PRIORITIES)
    kept = table.versions()[-runs:]
    if not kept:
        raise FileNotFoundError(f"no committed version under {root}")
    routed = None
    for version in kept:
        rows = (table.read(version).where(F.col("vdn").isNotNull())
                .select("agent_id", "vdn", "virtual_priority", F.lit(version).alias("version")))
        routed = rows if routed is None else routed.unionByName(rows)
    best = routed.groupBy("agent_id", "vdn", "version").agg(F.min("virtual_priority").alias("virtual_priority"))
    # A pair absent from a version has no row there, so the version before is
    # looked up by number, not by the previous row.
    order = Window.partitionBy("agent_id", "vdn").orderBy("version")
    previous = F.when(F.lag("version").over(order) == F.col("version") - 1, F.lag("virtual_priority").over(order))
    return best.select("agent_id", "vdn", F.col("version").cast("int").alias("version"), "virtual_priority",
                       previous.alias("previous_priority"))


# --- cold-start backfill ----------------------------------------------------------


def daily_cold_start_backfill(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Agents and routed rows cold start would have produced for every past run date.

    Rerunning cold start once per date would read the call log once per date.
    Instead: a candidate (staff, skilled, no live score) qualifies on date D
    exactly when their last flagged call is after midnight ``lookback_days``
    before D, i.e. on every D up to a last date derived from that call.  So
    one pass gives, per candidate, that last date and their routed rows; a sum
    per last date and a running total from the newest date down give every D.
    The running total works on one row per calendar date.
    """
    inputs = load_inputs(spark, base_dir)
    flagged = inputs.call_evals.where(is_unknown_call(policy))
    last_flag = flagged.groupBy("agent_id").agg(F.max("call_time").alias("_last_call"))
    candidates = cold_ops.unknown_agents(inputs, None, policy)
    per_agent = cold_ops.skill_only_priorities(candidates, inputs.vdn_routes, policy).groupBy("agent_id").agg(
        F.count_if(F.col("vdn").isNotNull() & F.col("priority").isNotNull()).alias("_routed"))
    last_day = last_lookback_day("_last_call", policy.lookback_days)
    span = inputs.call_evals.agg(F.date_add(F.min("call_time").cast("date"), 1).alias("d0"),
                                 F.date_add(F.max("call_time").cast("date"), 1).alias("d1"))
    d0 = span.select("d0").scalar()
    d1 = span.select("d1").scalar()
    per_day = (per_agent.join(last_flag, "agent_id")
               .select(F.least(last_day, d1).alias("as_of"), "_routed")
               .where(F.col("as_of") >= d0)
               .groupBy("as_of").agg(F.count(F.lit(1)).alias("_agents"), F.sum("_routed").alias("_routed")))
    calendar = span.select(F.explode(F.sequence("d0", "d1")).alias("as_of"))
    filled = calendar.join(per_day, "as_of", "left").fillna(0, ["_agents", "_routed"])
    newest_first = Window.orderBy(F.col("as_of").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("as_of",
                         F.sum("_agents").over(newest_first).cast("bigint").alias("agents"),
                         F.sum("_routed").over(newest_first).cast("bigint").alias("routed_rows"))


DAILY_COLD_START_BACKFILL_SQL = with_ctes(LIVE_CTES + """,
dates AS (SELECT CAST(d AS DATE) AS as_of FROM range(
            (SELECT CAST(min(call_time) AS DATE) + 1 FROM call_evals),
            (SELECT CAST(max(call_time) AS DATE) + 2 FROM call_evals), INTERVAL 1 DAY) t(d)),
flagged AS (SELECT agent_id, call_time FROM call_evals WHERE upper(sensor_key) = 'TLS' AND unknown_agent = 1),
cand AS (SELECT k.agent_id, k.line, k.skill, """ + UNIT_OF_LINE.format(l="k.line") + """ AS unit_name
         FROM agent_skills k
         WHERE starts_with(k.agent_id, '4') AND k.agent_id NOT IN (SELECT agent_id FROM ams)),
per_day AS (SELECT d.as_of, c.* FROM dates d JOIN cand c
            ON EXISTS (SELECT 1 FROM flagged f WHERE f.agent_id = c.agent_id
                       AND f.call_time > CAST(d.as_of - INTERVAL 5 DAY AS TIMESTAMP))),
cold_d AS (SELECT p.as_of, p.agent_id, r.vdn, min(CASE
             WHEN upper(p.line) = 'FTTH' AND upper(p.skill) = 'TLV_FTTH' THEN 1
             WHEN upper(p.line) = 'NONFTTH_MOBILE' AND upper(p.skill) = 'OR_MOBILE' THEN 1
             WHEN upper(p.line) = 'NONFTTH_MOBILE' AND upper(p.skill) = 'ARGENT_MOBILE' THEN 2
             WHEN upper(p.line) = 'NONFTTH_MOBILE' AND upper(p.skill) = 'METAL_MOBILE' THEN 3
             WHEN upper(p.line) = 'NONFTTH_FIXE' AND upper(p.skill) = 'OR_FIXE' THEN 1
             WHEN upper(p.line) = 'NONFTTH_FIXE' AND upper(p.skill) = 'ARGENT_FIXE' THEN 2
             WHEN upper(p.line) = 'NONFTTH_FIXE' AND upper(p.skill) = 'METAL_FIXE' THEN 3 END) AS priority
           FROM per_day p LEFT JOIN vdn_routes r ON upper(r.unit_name) = upper(p.unit_name)
           GROUP BY p.as_of, p.agent_id, r.vdn)""", """
SELECT d.as_of, count(DISTINCT c.agent_id) AS agents,
       count(*) FILTER (WHERE c.vdn IS NOT NULL AND c.priority IS NOT NULL) AS routed_rows
FROM dates d LEFT JOIN cold_d c ON c.as_of = d.as_of GROUP BY d.as_of""")


# --- call ingest and merge --------------------------------------------------------

# Reason recorded for calls whose unknown-agent flag is neither 0 nor 1.
BAD_FLAG_REASON = "bad_unknown_agent"


def call_evals_ingest(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Load delivered calls into a clean table (one row per call) and a quarantine.

    The input is read with its declared schema (a column of another type fails
    the job).  Valid rows (flag 0 or 1) are deduplicated by call id and written
    partitioned by call date; every other call id goes to the quarantine with
    its reason.  Both tables are versioned: a rerun commits a new version that
    replaces the old one and never adds a call twice.
    """
    root = out_root or run_folder(spark, "call_evals_ingest")
    calls = read_table(spark, base_dir, "call_evals")
    valid = F.coalesce(F.col("unknown_agent").isin(0, 1), F.lit(False))
    clean = distinct_calls(calls.where(valid)).withColumn(DATE, F.to_date("call_time"))
    quarantine = (calls.where(~valid).select("call_id").distinct()
                  .withColumn("reason", F.lit(BAD_FLAG_REASON)))
    clean_table = call_table(spark, f"{root}/clean")
    VersionedTable(spark, f"{root}/quarantine", quarantine.schema).overwrite(quarantine)
    clean_table.overwrite(clean)
    return clean_table.read().select(*schemas.CALL_COLUMNS, DATE)


CALL_EVALS_INGEST_SQL = """
SELECT DISTINCT *, CAST(call_time AS DATE) AS call_date FROM call_evals WHERE unknown_agent IN (0, 1)"""


def incremental_call_merge(spark: SparkSession, base_dir: str, watermark: str = "2026-12-26 00:00:00",
                           out_root: str | None = None) -> DataFrame:
    """Build the call table from deliveries before ``watermark``, then merge the later ones."""
    root = out_root or run_folder(spark, "call_table")
    calls = read_table(spark, base_dir, "call_evals")
    cut = F.lit(watermark).cast("timestamp_ntz")
    table = call_table(spark, root)
    merge_calls(table, calls.where(F.coalesce(F.col("recorded_at") < cut, F.lit(True))))
    merge_calls(table, calls.where(F.col("recorded_at") >= cut))
    return table.read().select(*schemas.CALL_COLUMNS)


INCREMENTAL_CALL_MERGE_SQL = "SELECT DISTINCT * FROM call_evals"

