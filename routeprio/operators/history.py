"""Past priorities: every refresh of the past replayed in one plan.

A refresh ran at each activation snapshot.  What it published depends on which units were
live, and on which flagged calls had arrived.  Both hold over runs of successive
snapshots, so priorities are computed once for each model that was ever live and
kept as spans of snapshot numbers; no step repeats per snapshot.  A sweep over
the ends of the spans then gives the best priority at every snapshot, and merges
equal neighbours.  All of this is done for one VDN of each kind (``scoring.vdn_kinds``).

Routes and spans multiply the rows.  Multiplied rows are dealt out by agent and VDN before
they are grouped, so that a task holds the groups of its own share only.  The number of
tasks grows with the scores, so that a share does not.

Snapshots are numbered from 1 in order of time.  A span holds from ``since`` up to
but not including ``until``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeprio.functions.labels import is_routed_unit, is_sentinel, is_staff, is_unknown_call, last_lookback_day, unit_of_line
from routeprio.operators.cold_start import skill_only_priorities
from routeprio.operators.relational import dealt_out, tasks_for
from routeprio.operators.scoring import borrowed_rows, routes_of_kinds, with_fallback, with_matrix_priority
from routeprio.policy import DEFAULT_POLICY, Policy
from routeprio.sources.store import materialize
from routeprio.sources.tables import Inputs

PAIR = ["agent_id", "vdn"]

#: Score rows whose spans one task works on.  Each gives a span for each kind of VDN and each time its model was live.
SCORES_PER_TASK = 100_000


def snapshot_times(inputs: Inputs) -> Column:
    """All snapshot times in ascending order, as one array."""
    return inputs.unit_activations.agg(F.array_sort(F.collect_set("activated_at"))).scalar()


def with_snapshot(rows: DataFrame, inputs: Inputs, name: str, time: str) -> DataFrame:
    """Adds how many snapshots lie at or before ``time``: the number of the one then valid, or 0.

    The snapshots are bisected: ``_steps`` falls from a power of two to 1, and a step is taken if the
    snapshot it leads to is not after ``time``.
    """
    steps = inputs.unit_activations.agg(F.expr(
        "reverse(transform(sequence(0, int(log2(count(DISTINCT activated_at) + 1))), i -> shiftleft(1, i)))")).scalar()
    return rows.withColumns({"_times": snapshot_times(inputs), "_steps": steps}).withColumn(name, F.aggregate(
        "_steps", F.lit(0), lambda at, step: F.when(F.get("_times", at + step - 1) <= F.col(time), at + step).otherwise(at),
    )).drop("_times", "_steps")


def live_spans(inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """When each routed unit was live: model_id, unit_name, since, until."""
    times = snapshot_times(inputs)
    live = (inputs.unit_activations.where("activated_at is not null").distinct()
            .select("unit_id", F.array_position(times, F.col("activated_at")).cast("int").alias("at"))
            .join(inputs.routing_units.where(is_routed_unit("unit_name", policy)), "unit_id"))
    order = Window.partitionBy("unit_id").orderBy("at")
    return (live.withColumn("_run", F.col("at") - F.row_number().over(order))
            .groupBy("unit_id", "model_id", "unit_name", "_run").agg(F.min("at").alias("since"), (F.max("at") + 1).alias("until"))
            .select("model_id", "unit_name", "since", "until"))


def _running(spans: DataFrame, keys: list[str], counts: dict[str, Column], tasks: int) -> DataFrame:
    """How many spans of each kind hold from every ``at`` where one starts or ends, per key.

    ``counts`` maps a column to the condition of the spans it counts.  Spans that start or
    end at the same ``at`` give equal rows.
    """
    ends = dealt_out(spans, *keys, tasks=tasks).select("*", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("_step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("_step")))))
    order = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return ends.select(*keys, "at", *[F.sum(F.when(counted, F.col("_step")).otherwise(0)).over(order).alias(name)
                                      for name, counted in counts.items()])


def _periods(states: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Longest spans of one non-null ``value``, from its value at every ``at`` where it may change."""
    order = Window.partitionBy(*keys).orderBy("at")
    changes = (states.withColumn("_before", F.lag(value).over(order))
               .where(~F.col(value).eqNullSafe(F.col("_before"))))
    return (changes.select(*keys, value, F.col("at").alias("since"), F.lead("at").over(order).alias("until"))
            .where(F.col(value).isNotNull()))


def scored_spans(inputs: Inputs, live: DataFrame, routes: DataFrame, policy: Policy = DEFAULT_POLICY, tasks: int = 0) -> DataFrame:
    """The best scored priority of each agent and VDN under each model, while it was live."""
    models = live.select("model_id", "unit_name").distinct()
    scores = inputs.model_scores.join(F.broadcast(models), "model_id").select("model_id", "unit_name", "agent_id", "percentile")
    rows = with_fallback(with_matrix_priority(
        borrowed_rows(scores, inputs.agent_skills, routes, policy, tasks), policy), policy)
    best = dealt_out(rows.select("model_id", "unit_name", *PAIR, "priority"), *PAIR, tasks=tasks).groupBy(
        "model_id", "unit_name", *PAIR).agg(F.min("priority").alias("priority"))
    return best.join(F.broadcast(live), ["model_id", "unit_name"]).select(*PAIR, "priority", "since", "until")


def flagged_spans(inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """At which snapshots staff had a recent flagged call that had arrived by then."""
    calls = inputs.call_evals.where(is_staff("agent_id", policy) & is_unknown_call(policy)).select(
        "agent_id", "recorded_at", last_lookback_day("call_time", policy.lookback_days).alias("_last_day"))
    arrived = with_snapshot(calls, inputs, "_arrived", "recorded_at").select("agent_id", "_arrived", "_last_day").distinct()
    day_end = (F.date_add("_last_day", 1).cast("timestamp_ntz") - F.expr("INTERVAL '0.000001' SECOND")).alias("_day_end")
    return with_snapshot(arrived.select("agent_id", "_arrived", day_end), inputs, "_last", "_day_end").select(
        "agent_id", (F.col("_arrived") + 1).alias("since"), (F.col("_last") + 1).alias("until")).where("since < until")


def cold_start_spans(inputs: Inputs, live: DataFrame, routes: DataFrame, policy: Policy = DEFAULT_POLICY, tasks: int = 0) -> DataFrame:
    """Skill-only priorities of staff at the snapshots at which they were flagged and had no live score.

    A live model without scores leaves an unknown id among the scored ones, so that
    nobody counts as unscored then.
    """
    flagged = materialize(inputs.spark, flagged_spans(inputs, policy).join(
        inputs.agent_skills.select("agent_id"), "agent_id", "left_semi"), "flagged")
    agents = flagged.select("agent_id").distinct()
    ever_live = live.select("model_id").distinct()
    scored = inputs.model_scores.join(F.broadcast(ever_live), "model_id").select("model_id", "agent_id")
    complete = scored.groupBy("model_id").agg(F.count_if(F.col("agent_id").isNull()).alias("_nulls")).where("_nulls = 0")
    blocked = live.join(F.broadcast(complete), "model_id", "left_anti").select("since", "until").distinct()
    known = (scored.join(agents, "agent_id", "left_semi").distinct().join(F.broadcast(live), "model_id")
             .select("agent_id", "since", "until"))
    # A few spans at most, as only units that were live without scores have one.
    everyone = agents.withColumn("_blocked", blocked.agg(F.collect_list(F.struct("since", "until"))).scalar()).select(
        "agent_id", F.inline("_blocked"))
    spans = flagged.withColumn("flagged", F.lit(True)).unionByName(
        known.unionByName(everyone).withColumn("flagged", F.lit(False)))
    states = _running(spans, ["agent_id"], {"_flagged": F.col("flagged"), "_scored": ~F.col("flagged")}, tasks)
    open_at = _periods(states.withColumn("_open", F.when((F.col("_flagged") > 0) & (F.col("_scored") == 0), True)), ["agent_id"], "_open")
    skills = inputs.agent_skills.join(agents, "agent_id", "left_semi").withColumn("unit_name", unit_of_line("line", policy))
    return (skill_only_priorities(skills, routes, policy).join(open_at, "agent_id")
            .select(*PAIR, "priority", "since", "until"))


def priority_spans(inputs: Inputs, kinds: DataFrame, policy: Policy = DEFAULT_POLICY, tasks: int = 0) -> DataFrame:
    """Best priority of each agent on each kind of VDN over all snapshots: agent_id, kind, priority, since, until.

    Spans of a pair are as long as possible and never overlap.  Snapshots at which the
    pair had no priority are in none.  Placeholder agents and rows without a VDN are left out.
    The spans come in at least ``tasks`` partitions, which a join with them keeps.
    """
    live = materialize(inputs.spark, live_spans(inputs, policy), "live_spans")
    routes = routes_of_kinds(inputs.vdn_routes, kinds)
    tasks = max(tasks, tasks_for(inputs.model_scores, SCORES_PER_TASK))
    spans = scored_spans(inputs, live, routes, policy, tasks).unionByName(cold_start_spans(inputs, live, routes, policy, tasks)).where(
        F.col("agent_id").isNotNull() & F.col("vdn").isNotNull() & F.col("priority").isNotNull() & ~is_sentinel("agent_id", policy))
    levels = policy.priority_levels()
    states = _running(spans, PAIR, {f"_at_{level}": F.col("priority") == level for level in levels}, tasks)
    best = F.coalesce(*[F.when(F.col(f"_at_{level}") > 0, level) for level in levels]).cast("int")
    return _periods(states.withColumn("priority", best), PAIR, "priority").withColumnRenamed("vdn", "kind")
