"""What a refresh gave each agent, kept with a digest of the inputs it came from.

An agent's priorities follow from their own scores, skills and flagged calls, and
from a setup that all share: live units, routes and rules.  While neither changes, they need not be
computed again.  The stored rows are a pure cache: they hold for these inputs
whatever became of the run that stored them.
"""

from __future__ import annotations

from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeprio.functions.labels import is_staff, unit_of_line
from routeprio.operators.cold_start import recent_unknown_calls, skill_only_priorities
from routeprio.operators.scoring import active_models, borrowed_rows, with_fallback, with_matrix_priority
from routeprio.policy import DEFAULT_POLICY, Policy
from routeprio.sources.tables import Inputs

ROW = T.ArrayType(T.StructType([T.StructField("priority", T.IntegerType()), T.StructField("vdn", T.IntegerType())]))
#: What is kept of each agent who has a live score or a recent flagged call.
STATE = T.StructType([T.StructField("setup", T.StringType()), T.StructField("agent_id", T.StringType()),
                      T.StructField("digest", T.DecimalType(38, 0)), T.StructField("rows", ROW)])


def _hash(kind: str, *columns: str) -> Column:
    """A hash of one row; which columns are NULL counts too."""
    return F.xxhash64(F.lit(kind), *[part for name in columns for part in (F.col(name).isNull(), F.col(name))]).cast("decimal(20,0)")


def setup_digest(inputs: Inputs, live: DataFrame, policy: Policy = DEFAULT_POLICY) -> str:
    """A digest of all that concerns every agent: rules, live models, routes, and whether cold start is off."""
    models = active_models(inputs, policy).agg(F.sum(_hash("model", "model_id", "unit_name"))).first()[0]
    routes = inputs.vdn_routes.agg(F.sum(_hash("route", "unit_name", "vdn"))).first()[0]
    unscored = live.where("agent_id is null").isEmpty()
    return sha256(f"{policy!r} {models} {routes} {unscored}".encode()).hexdigest()


def agent_digests(inputs: Inputs, live: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``agent_id``, a ``digest`` of the agent's own inputs, and whether they are ``flagged`` and ``scored``."""
    flagged = recent_unknown_calls(inputs.call_evals, as_of, policy).where(is_staff("agent_id", policy)).select("agent_id").distinct()
    no = F.lit(False)
    rows = live.where("agent_id is not null").select(
        "agent_id", _hash("score", "model_id", "unit_name", "percentile").alias("part"), no.alias("flagged"), F.lit(True).alias("scored"))
    rows = rows.union(inputs.agent_skills.select("agent_id", _hash("skill", "line", "skill"), no, no))
    rows = rows.union(flagged.select("agent_id", _hash("flagged"), F.lit(True), no))
    # A sum, as the order of rows means nothing but their number may.
    return rows.groupBy("agent_id").agg(F.sum("part").cast("decimal(38,0)").alias("digest"), F.max("flagged").alias("flagged"),
                                        F.max("scored").alias("scored")).where("flagged or scored")


def rows_of_agents(inputs: Inputs, live: DataFrame, agents: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (agent_id, priority, vdn) that a refresh gives to ``agents`` (from ``agent_digests``)."""
    def of(frame: DataFrame, chosen: DataFrame) -> DataFrame:
        return frame.join(chosen.select("agent_id"), "agent_id", "left_semi")

    scored = with_fallback(with_matrix_priority(borrowed_rows(
        of(live, agents), of(inputs.agent_skills, agents), inputs.vdn_routes, policy), policy), policy)
    # One live model without scores leaves an unknown id among the scored ones: nobody counts as unscored then.
    unknown_ids = live.select(F.count_if(F.col("agent_id").isNull())).scalar()
    unscored = of(inputs.agent_skills, agents.where("flagged and not scored")).where(unknown_ids == 0)
    cold = skill_only_priorities(unscored.withColumn("unit_name", unit_of_line("line", policy)), inputs.vdn_routes, policy)
    return scored.select("agent_id", "priority", "vdn").union(cold.select("agent_id", "priority", "vdn")).distinct()
