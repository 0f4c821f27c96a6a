"""Scored agents: live models, percentiles, VDN expansion, skills, borrowing, priority.

Plan shape at scale.  ``model_scores`` is the big input and is never shuffled by
``model_id`` (a handful of values, so every model would land in one task): the
live models are a size-checked broadcast side of an inner join.  An agent's own
skills and those to borrow are attached together, with one shuffle of the scores
on ``(agent_id, line)``.  The routing numbers are a
small broadcast table, so the fan-out to VDNs happens last, after every shuffle,
and the rule matrix runs in the same code-generated stage as that expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeprio.functions.labels import folded, is_mobile_vdn, is_routed_unit, label_eq, label_in, line_of_unit
from routeprio.functions.rules import fallback_priority, matrix_priority
from routeprio.operators.relational import dealt_out, latest_rows
from routeprio.policy import DEFAULT_POLICY, Policy
from routeprio.sources.store import materialize
from routeprio.sources.tables import Inputs

SCORE_COLUMNS = ["model_id", "unit_name", "agent_id", "percentile"]
SKILL_ROW_COLUMNS = SCORE_COLUMNS + ["vdn", "line", "skill_tag", "skill"]


def latest_snapshot_units(inputs: Inputs) -> DataFrame:
    """Activation rows at the newest activation time (repeats kept)."""
    return latest_rows(inputs.unit_activations, "activated_at")


def live_units(inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Routing units of the routed lines that are switched on in the latest snapshot."""
    live_ids = latest_snapshot_units(inputs).select("unit_id")
    return (inputs.routing_units
            .where(is_routed_unit("unit_name", policy))
            .join(live_ids, "unit_id", "left_semi"))


def active_models(inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(model_id, unit_name) of each live routed unit; model_id may be NULL."""
    return live_units(inputs, policy).select("model_id", "unit_name")


def active_model_scores(inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every score row of the live models, plus one NULL-agent row per live model without scores.

    The live models come from the unit catalogue and are tiny, so the join with
    the score table is a broadcast hash join that streams the scores in place.
    """
    models = active_models(inputs, policy)
    scored = inputs.model_scores.join(models, "model_id").select(*SCORE_COLUMNS)
    with_scores = scored.select("model_id").distinct()
    unscored = (models.join(with_scores, "model_id", "left_anti")
                .select("model_id", "unit_name",
                        F.lit(None).cast("string").alias("agent_id"),
                        F.lit(None).cast("double").alias("percentile")))
    return scored.unionByName(unscored)


def live_scores(inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``active_model_scores`` written once per set of inputs and read back.

    Scoring, borrowing, cold start and its NOT IN test all read the live score
    rows; materialising them means the score table is scanned once per refresh
    instead of once per branch.
    """
    made_for, frame = inputs.derived.get("live_scores", (None, None))
    if made_for is not policy:
        frame = materialize(inputs.spark, active_model_scores(inputs, policy), "live_scores")
        inputs.derived["live_scores"] = (policy, frame)
    return frame


def _with_line(scores: DataFrame, policy: Policy) -> DataFrame:
    return scores.withColumn("line", line_of_unit("unit_name", policy))


def expand_routes(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per route of the row's unit (names ignoring case); no route gives vdn NULL."""
    keyed_routes = routes.select(folded("unit_name").alias("_unit_key"), "vdn")
    return (rows.withColumn("_unit_key", folded("unit_name"))
            .join(keyed_routes, "_unit_key", "left")
            .drop("_unit_key"))


def vdn_kinds(routes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each routed VDN and its ``kind``: the smallest VDN that serves the same routed units and is mobile or not like it.

    An agent has the same priority on all VDNs of a kind, so reports can work on one of them.
    """
    units = (routes.where(F.col("vdn").isNotNull() & label_in("unit_name", policy.unit_lines))
             .groupBy("vdn").agg(F.array_sort(F.collect_set(folded("unit_name"))).alias("_units")))
    alike = Window.partitionBy("_units", is_mobile_vdn("vdn", policy))
    return units.select("vdn", F.min("vdn").over(alike).alias("kind"))


def routes_of_kinds(routes: DataFrame, kinds: DataFrame) -> DataFrame:
    """The routes of one VDN of each kind."""
    return routes.join(F.broadcast(kinds.select(F.col("kind").alias("vdn"))), "vdn", "left_semi").select("unit_name", "vdn").distinct()


def attach_skills(rows: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per skill row of the agent on the row's line; no match keeps one row with NULL skill."""
    keyed = skills.select("agent_id", folded("line").alias("_line_key"),
                          F.col("line").alias("skill_tag"), "skill")
    return (rows.withColumn("_line_key", folded("line"))
            .join(keyed, ["agent_id", "_line_key"], "left")
            .drop("_line_key"))


def attach_own_or_donor_skills(rows: DataFrame, skills: DataFrame, policy: Policy = DEFAULT_POLICY, tasks: int = 0) -> DataFrame:
    """``attach_skills``, and for FTTH rows without a match the skills that their agent can lend from other lines.

    ``_mobile_donor`` and ``_fixe_donor`` hold the agent's smallest upper-cased
    skill on that line.  Agents without an FTTH skill row get a row of donors in
    its place, so one join finds either.  It runs in at least ``tasks`` tasks.
    """
    nothing = F.lit(None).cast("string")
    donors = skills.groupBy("agent_id").agg(
        F.min(F.when(label_eq("line", policy.mobile_line), F.upper("skill"))).alias("_mobile_donor"),
        F.min(F.when(label_eq("line", policy.fixe_line), F.upper("skill"))).alias("_fixe_donor"),
        F.max(F.coalesce(label_eq("line", policy.fibre_line), F.lit(False))).alias("_own"),
    ).where(~F.col("_own") & F.coalesce("_mobile_donor", "_fixe_donor").isNotNull())
    keyed = skills.select("agent_id", folded("line").alias("_line_key"), F.col("line").alias("skill_tag"), "skill",
                          nothing.alias("_mobile_donor"), nothing.alias("_fixe_donor"))
    keyed = keyed.unionByName(donors.select(
        "agent_id", folded(F.lit(policy.fibre_line)).alias("_line_key"), nothing.alias("skill_tag"),
        nothing.alias("skill"), "_mobile_donor", "_fixe_donor"))
    return (dealt_out(rows.withColumn("_line_key", folded("line")), "agent_id", "_line_key", tasks=tasks)
            .join(keyed, ["agent_id", "_line_key"], "left")
            .drop("_line_key"))


def borrow_skills(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Tag rows without a skill row by VDN and give FTTH rows the donor line's skill.

    Rows without a skill row are tagged Mobile on a mobile VDN (any line), and
    the remaining FTTH ones Fixe.  Only FTTH rows borrow: Mobile-tagged rows the
    agent's smallest Mobile skill, Fixe-tagged rows on a known non-mobile VDN the
    smallest Fixe skill.  A direct skill row, even with a NULL skill, blocks
    borrowing, and the row count never changes.
    """
    mobile_vdn = is_mobile_vdn("vdn", policy)
    fibre = F.col("line") == policy.fibre_line
    tag = (F.when(F.col("skill_tag").isNotNull(), F.col("skill_tag"))
           .when(mobile_vdn, F.lit(policy.mobile_borrow_tag))
           .when(fibre, F.lit(policy.fixe_borrow_tag)))
    borrowed = (F.when(fibre & (F.col("skill_tag") == policy.mobile_borrow_tag), F.col("_mobile_donor"))
                .when(fibre & (F.col("skill_tag") == policy.fixe_borrow_tag)
                      & F.col("vdn").isNotNull() & ~mobile_vdn, F.col("_fixe_donor")))
    return (rows.withColumn("skill_tag", tag)
            .withColumn("skill", F.coalesce(F.col("skill"), borrowed))
            .select(*SKILL_ROW_COLUMNS))


def scored_agent_vdns(inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Live score rows expanded to every VDN of their unit, with the unit's product line."""
    rows = _with_line(live_scores(inputs, policy), policy)
    return expand_routes(rows, inputs.vdn_routes).select(*SCORE_COLUMNS, "vdn", "line")


def scored_agent_skills(inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Expanded score rows with the agent's own skill rows on the unit's line."""
    rows = attach_skills(_with_line(live_scores(inputs, policy), policy), inputs.agent_skills)
    return expand_routes(rows, inputs.vdn_routes).select(*SKILL_ROW_COLUMNS)


def borrowed_rows(scores: DataFrame, skills: DataFrame, routes: DataFrame,
                  policy: Policy = DEFAULT_POLICY, tasks: int = 0) -> DataFrame:
    """Live score rows with skills, donor skills and VDNs, after borrowing."""
    rows = attach_own_or_donor_skills(_with_line(scores, policy), skills, policy, tasks)
    return borrow_skills(expand_routes(rows, routes), policy)


def ftth_skill_borrowing(inputs: Inputs, policy: Policy = DEFAULT_POLICY, routes: DataFrame | None = None) -> DataFrame:
    """Expanded, skilled score rows after FTTH rows borrow a Mobile or Fixe skill; ``routes`` are all unless given."""
    return borrowed_rows(live_scores(inputs, policy), inputs.agent_skills, inputs.vdn_routes if routes is None else routes, policy)


def with_matrix_priority(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return rows.withColumn("priority", matrix_priority("line", "skill", "percentile", policy))


def matrix_priorities(inputs: Inputs, policy: Policy = DEFAULT_POLICY, routes: DataFrame | None = None) -> DataFrame:
    """Borrowed rows with the matrix priority; misses stay NULL."""
    return with_matrix_priority(ftth_skill_borrowing(inputs, policy, routes), policy)


def with_fallback(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keep the matrix priority in ``matrix_priority`` and fill misses from the percentile."""
    return (rows.withColumnRenamed("priority", "matrix_priority")
            .withColumn("priority", F.coalesce(F.col("matrix_priority"),
                                               fallback_priority("percentile", policy))))


def scored_priorities(inputs: Inputs, policy: Policy = DEFAULT_POLICY, keep_matrix: bool = False,
                      routes: DataFrame | None = None) -> DataFrame:
    """Priority of each scored agent on each VDN: the matrix, else the percentile fallback."""
    rows = with_fallback(matrix_priorities(inputs, policy, routes), policy)
    if keep_matrix:
        return rows
    return rows.select(*SCORE_COLUMNS, "vdn", "line", "skill", "priority")
