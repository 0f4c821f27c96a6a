"""Fresh priority rows and the steps that publish them into the priority table.

Publishing replaces every routed row (non-NULL vdn) of the target, whatever its
evaluator, keeps the agent-wide rows (NULL vdn) and appends the fresh rows; then
placeholder agents are removed from routed rows.  Each step is a pure
DataFrame function; writing the result safely is the job of ``sources.store``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprio.functions.labels import is_sentinel
from routeprio.operators.cold_start import cold_start_priorities
from routeprio.operators.relational import delete_where, latest_time
from routeprio.operators.scoring import scored_priorities
from routeprio.policy import DEFAULT_POLICY, Policy
from routeprio.schemas import PRIORITY_COLUMNS
from routeprio.sources.tables import Inputs


def stamp(rows: DataFrame, inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Turn (agent_id, priority, vdn) rows into priority-table rows of this refresh."""
    return rows.select(
        "agent_id",
        F.lit(None).cast("string").alias("agent_group"),
        F.col("priority").cast("int").alias("virtual_priority"),
        latest_time(inputs.unit_activations, "activated_at").alias("active_datetime"),
        F.lit(policy.evaluator_instance).alias("evaluator_instance"),
        "vdn",
    )


def fresh_priority_rows(inputs: Inputs, as_of: date, policy: Policy = DEFAULT_POLICY,
                        scored: DataFrame | None = None, cold: DataFrame | None = None) -> DataFrame:
    """Distinct scored and cold-start rows, stamped with the latest activation time.

    The stamp columns are constant within a run, so duplicates are removed on
    (agent_id, priority, vdn) before stamping: a narrower shuffle with the same
    result as a distinct over all six columns.
    """
    if scored is None:
        scored = scored_priorities(inputs, policy)
    if cold is None:
        cold = cold_start_priorities(inputs, as_of, policy)
    keys = ["agent_id", "priority", "vdn"]
    rows = scored.select(*keys).unionByName(cold.select(*keys)).distinct()
    return stamp(rows, inputs, policy)


def target_after_route_delete(target: DataFrame) -> DataFrame:
    """The target's agent-wide rows: routed rows are deleted whatever their evaluator."""
    return delete_where(target, F.col("vdn").isNotNull())


def append_rows(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """Bag union, positional columns bound by name; nothing is deduplicated."""
    return target.select(*PRIORITY_COLUMNS).unionByName(fresh.select(*PRIORITY_COLUMNS))


def remove_routed_sentinels(table: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Drop placeholder agents' routed rows; their agent-wide rows and NULL ids stay."""
    return delete_where(table, is_sentinel("agent_id", policy) & F.col("vdn").isNotNull())


def next_priority_table(target: DataFrame, fresh: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The priority table after one refresh: kept agent-wide rows, then the fresh rows."""
    return remove_routed_sentinels(append_rows(target_after_route_delete(target), fresh), policy)
