"""Hand-sized cases, each pinning one rule of the refresh.

Base setup: the Fixe, Mobile and FTTH units are live; Fixe routes to 1001,
Mobile to 1002, FTTH to 1028 (a mobile VDN) and 2001.  Agent 900 is scored by
every model.  Agent 41 took one TLS call flagged unknown on 2024-01-29, and the
run date is 2024-01-30.  Each case lists agent 41's scores and skills and the
published (vdn, priority) rows expected for agent 41.  All rows are made up
for the test.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from routeprio import schemas
from routeprio.operators import publish
from routeprio.sources.tables import Inputs

AS_OF = date(2024, 1, 30)
LIVE_AT = datetime(2024, 1, 1, 5, 0)
UNITS = {"Fixe": (1, "telco_france_Fixe", 101), "Mobile": (2, "telco_france_Mobile", 102),
         "FTTH": (3, "telco_france_FTTH", 103)}
LINE_OF_SKILL = {"FIXE": "NonFTTH_Fixe", "MOBILE": "NonFTTH_Mobile", "FTTH": "FTTH"}


def build_inputs(spark, scores41=None, skills41=(), call_time=datetime(2024, 1, 29, 10, 0),
                 unscored_models=(), no_routes_for=(), no_activations=False, target=()):
    scores41 = scores41 or {}
    activations = [] if no_activations else [(uid, LIVE_AT) for uid, _, _ in UNITS.values()]
    units = list(UNITS.values())
    scores = []
    for key, (_, _, model) in UNITS.items():
        if key in unscored_models:
            continue
        scores.append((model, "900", 0.5))
        if key in scores41:
            scores.append((model, "41", scores41[key]))
    routes = [(name, vdn) for name, vdn in [("telco_france_Fixe", 1001), ("telco_france_Mobile", 1002),
                                            ("telco_france_FTTH", 1028), ("telco_france_FTTH", 2001)]
              if not any(name.endswith(u) for u in no_routes_for)]
    skills = [("41", LINE_OF_SKILL[skill.rsplit("_", 1)[1]], skill) for skill in skills41]
    skills.append(("900", "NonFTTH_Fixe", "OR_FIXE"))
    calls = [(1, "41", call_time, "TLS", 1, 1001, call_time)]
    frames = {
        "unit_activations": (activations, schemas.UNIT_ACTIVATIONS),
        "routing_units": (units, schemas.ROUTING_UNITS),
        "model_scores": (scores, schemas.MODEL_SCORES),
        "vdn_routes": (routes, schemas.VDN_ROUTES),
        "agent_skills": (skills, schemas.AGENT_SKILLS),
        "call_evals": (calls, schemas.CALL_EVALS),
        "agent_priorities": (list(target), schemas.AGENT_PRIORITIES),
    }
    return Inputs.from_frames(spark, **{name: spark.createDataFrame(rows, schema)
                                        for name, (rows, schema) in frames.items()})


def agent41(spark, **kwargs):
    fresh = publish.fresh_priority_rows(build_inputs(spark, **kwargs), AS_OF)
    rows = fresh.where("agent_id = '41'").collect()
    return Counter((r.vdn, r.virtual_priority) for r in rows), rows


CASES = [
    ("edge joins the higher Fixe band", dict(scores41={"Fixe": 0.5}, skills41=["ARGENT_FIXE"]),
     {(1001, 1): 1}),
    ("Fixe top band starts at 0.8", dict(scores41={"Fixe": 0.8}, skills41=["METAL_FIXE"]), {(1001, 0): 1}),
    ("Mobile rules compare labels ignoring case", dict(scores41={"Mobile": 0.3}, skills41=["METAL_MOBILE"]),
     {(1002, 4): 1}),
    ("edge joins the lower FTTH band", dict(scores41={"FTTH": 0.7}, skills41=["TLV_FTTH"]),
     {(1028, 1): 1, (2001, 1): 1}),
    ("FTTH borrows Mobile on a mobile VDN and Fixe elsewhere",
     dict(scores41={"FTTH": 0.4}, skills41=["OR_FIXE", "METAL_MOBILE"]), {(1028, 4): 1, (2001, 2): 1}),
    ("fallback covers all three bands", dict(scores41={"Fixe": 0.5, "Mobile": 0.7, "FTTH": 0.49}),
     {(1001, 1): 1, (1002, 0): 1, (1028, 3): 1, (2001, 3): 1}),
    ("out-of-range and NULL percentiles give no priority",
     dict(scores41={"Fixe": 1.05, "Mobile": None}, skills41=["OR_FIXE"]), {(1001, None): 1, (1002, None): 1}),
    ("two skills give two rows on one VDN", dict(scores41={"Fixe": 0.6}, skills41=["OR_FIXE", "METAL_FIXE"]),
     {(1001, 0): 1, (1001, 1): 1}),
    ("cold start keeps the smallest priority", dict(skills41=["OR_FIXE", "METAL_FIXE"]), {(1001, 1): 1}),
    ("the look-back cutoff is strict", dict(skills41=["OR_FIXE"], call_time=datetime(2024, 1, 25)), {}),
    ("cold start has no fallback", dict(skills41=["TRAINEE_FIXE"]), {(1001, None): 1}),
    ("a live model without scores turns cold start off", dict(skills41=["OR_FIXE"], unscored_models=("Mobile",)),
     {}),
    ("no borrowing without a VDN", dict(scores41={"FTTH": 0.1}, skills41=["METAL_FIXE"], no_routes_for=("FTTH",)),
     {(None, 3): 1}),
    ("a direct skill row blocks borrowing", dict(scores41={"FTTH": 0.1}, skills41=["TRAINEE_FTTH", "METAL_FIXE"]),
     {(1028, 3): 1, (2001, 3): 1}),
]


@pytest.mark.parametrize("label,kwargs,expected", CASES, ids=[c[0] for c in CASES])
def test_refresh_case(spark, label, kwargs, expected):
    got, _ = agent41(spark, **kwargs)
    assert got == Counter(expected), label


def test_no_activation_still_runs_cold_start_with_null_stamp(spark):
    got, rows = agent41(spark, skills41=["OR_FIXE"], no_activations=True)
    assert got == Counter({(1001, 1): 1})
    assert all(r.active_datetime is None and r.evaluator_instance == "default" and r.agent_group is None
               for r in rows)


def _priority_rows(spark, keys):
    rows = [(agent, "g", 1, LIVE_AT, "default", vdn) for agent, vdn in keys]
    return spark.createDataFrame(rows, schemas.AGENT_PRIORITIES)


@pytest.mark.parametrize("target,fresh,expected", [
    ([("41", 1001), ("41", None)], [("41", 1002), ("41", None)], [("41", 1002), ("41", None), ("41", None)]),
    ([], [("-1", 1001), ("!", 1001), ("!", None), (None, 1001)], [("!", None), (None, 1001)]),
    ([("41", 1001), ("41", None)], [], [("41", None)]),
], ids=["routed rows replaced, agent-wide rows kept", "placeholders leave routed rows only",
        "empty refresh still clears routed rows"])
def test_publish_steps(spark, target, fresh, expected):
    table = publish.next_priority_table(_priority_rows(spark, target), _priority_rows(spark, fresh))
    assert Counter((r.agent_id, r.vdn) for r in table.collect()) == Counter(expected)
