"""Declared schemas of the seven inputs and of the published priority table."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TS = T.TimestampNTZType()

# A unit switched on in an activation snapshot.
UNIT_ACTIVATIONS = _schema(("unit_id", T.LongType()), ("activated_at", TS))

# A routing unit (model version) and its scoring model.
ROUTING_UNITS = _schema(("unit_id", T.LongType()), ("unit_name", T.StringType()), ("model_id", T.LongType()))

# A routing number (VDN) served by a unit.
VDN_ROUTES = _schema(("unit_name", T.StringType()), ("vdn", T.IntegerType()))

# An agent's percentile under a scoring model; 1 is best.
MODEL_SCORES = _schema(("model_id", T.LongType()), ("agent_id", T.StringType()), ("percentile", T.DoubleType()))

# An agent's skill on a product line.
AGENT_SKILLS = _schema(("agent_id", T.StringType()), ("line", T.StringType()), ("skill", T.StringType()))

# An evaluated call; repeated deliveries repeat the whole row.
CALL_EVALS = _schema(
    ("call_id", T.LongType()),
    ("agent_id", T.StringType()),
    ("call_time", TS),
    ("sensor_key", T.StringType()),
    ("unknown_agent", T.IntegerType()),
    ("vdn", T.IntegerType()),
    ("recorded_at", TS),
)

# The priority table the refresh rewrites; a NULL vdn marks an agent-wide row.
AGENT_PRIORITIES = _schema(
    ("agent_id", T.StringType()),
    ("agent_group", T.StringType()),
    ("virtual_priority", T.IntegerType()),
    ("active_datetime", TS),
    ("evaluator_instance", T.StringType()),
    ("vdn", T.IntegerType()),
)

INPUTS = {
    "unit_activations": UNIT_ACTIVATIONS,
    "routing_units": ROUTING_UNITS,
    "vdn_routes": VDN_ROUTES,
    "model_scores": MODEL_SCORES,
    "agent_skills": AGENT_SKILLS,
    "call_evals": CALL_EVALS,
    "agent_priorities": AGENT_PRIORITIES,
}

PRIORITY_COLUMNS = [f.name for f in AGENT_PRIORITIES.fields]
CALL_COLUMNS = [f.name for f in CALL_EVALS.fields]
