"""Rule tables at, just below and just above every band edge, and their properties."""

from __future__ import annotations

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from routeprio.functions.rules import cold_start_priority, fallback_priority, matrix_priority
from routeprio.policy import DEFAULT_POLICY

# Expected matrix, written as explicit intervals: (low, high, low included, high included).
FIXE = [(0.0, 0.3, True, False), (0.3, 0.5, True, False), (0.5, 0.8, True, False), (0.8, 1.0, True, True)]
MOBILE = [(0.0, 0.3, True, False), (0.3, 0.5, True, False), (0.5, 0.7, True, False), (0.7, 1.0, True, True)]
FTTH = [(0.0, 0.3, True, True), (0.3, 0.5, False, True), (0.5, 0.7, False, True), (0.7, 1.0, False, True)]
EXPECTED = {
    ("NonFTTH_Fixe", "OR_FIXE"): (FIXE, (2, 1, 0, 0)),
    ("NonFTTH_Fixe", "ARGENT_FIXE"): (FIXE, (3, 2, 1, 0)),
    ("NonFTTH_Fixe", "METAL_FIXE"): (FIXE, (3, 2, 1, 0)),
    ("NonFTTH_Mobile", "OR_MOBILE"): (MOBILE, (3, 2, 1, 0)),
    ("NonFTTH_Mobile", "ARGENT_MOBILE"): (MOBILE, (4, 3, 1, 0)),
    ("NonFTTH_Mobile", "METAL_MOBILE"): (MOBILE, (5, 4, 2, 1)),
    ("FTTH", "TLV_FTTH"): (FTTH, (3, 2, 1, 0)),
    ("FTTH", "OR_FIXE"): (FTTH, (3, 2, 1, 0)),
    ("FTTH", "ARGENT_FIXE"): (FTTH, (4, 3, 2, 0)),
    ("FTTH", "METAL_FIXE"): (FTTH, (5, 4, 3, 0)),
    ("FTTH", "OR_MOBILE"): (FTTH, (3, 2, 1, 0)),
    ("FTTH", "ARGENT_MOBILE"): (FTTH, (4, 3, 2, 0)),
    ("FTTH", "METAL_MOBILE"): (FTTH, (5, 4, 3, 0)),
}


BY_LABEL = {(line.upper(), skill.upper()): value for (line, skill), value in EXPECTED.items()}


def expected_matrix(line, skill, p):
    if line is None or skill is None or p is None:
        return None
    entry = BY_LABEL.get((line.upper(), skill.upper()))
    if entry is None:
        return None
    for (lo, hi, lo_in, hi_in), value in zip(*entry):
        if (p > lo or (lo_in and p == lo)) and (p < hi or (hi_in and p == hi)):
            return value
    return None


def expected_fallback(p):
    if p is None or p < 0 or p > 1:
        return None
    return 0 if p >= 0.7 else 1 if p >= 0.5 else 3


EDGES = [0.0, 0.3, 0.5, 0.7, 0.8, 1.0]
PROBES = sorted({x for e in EDGES for x in (e, math.nextafter(e, -1), math.nextafter(e, 2))}) + [0.42, 0.61]

SCHEMA = T.StructType([T.StructField("line", T.StringType()), T.StructField("skill", T.StringType()),
                       T.StructField("p", T.DoubleType())])


def _evaluate(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    out = frame.select("line", "skill", "p",
                       matrix_priority("line", "skill", "p", DEFAULT_POLICY).alias("m"),
                       fallback_priority("p", DEFAULT_POLICY).alias("f"),
                       cold_start_priority("line", "skill", DEFAULT_POLICY).alias("c"))
    return out.collect()


def test_every_matrix_rule_at_band_edges(spark):
    rows = [(line, skill, p) for (line, skill) in EXPECTED for p in PROBES + [None, -0.01, 1.01]]
    # Labels in other cases match; a trailing space or an unknown skill does not.
    rows += [("ftth", "tlv_ftth", 0.3), ("NONFTTH_MOBILE", "Or_Mobile", 0.7), ("NonFTTH_Fixe", "OR_FIXE ", 0.5),
             ("NonFTTH_Fixe", "TRAINEE", 0.5), (None, "OR_FIXE", 0.5), ("NonFTTH_Fixe", None, 0.5),
             ("NonFTTH_Mobile", "OR_FIXE", 0.5)]
    for r in _evaluate(spark, rows):
        assert r.m == expected_matrix(r.line, r.skill, r.p), (r.line, r.skill, r.p)
        assert r.f == expected_fallback(r.p), r.p


def test_rules_make_code_that_the_jvm_compiles(spark, capsys):
    """The JVM only ever interprets methods of more than 8000 bytes."""
    spark.range(9).selectExpr("string(id) AS line", "string(id) AS skill", "double(id) AS p").select(
        matrix_priority("line", "skill", "p", DEFAULT_POLICY)).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000


def test_cold_start_rules(spark):
    rows = [("FTTH", "TLV_FTTH", None), ("nonftth_mobile", "or_mobile", None), ("NonFTTH_Mobile", "ARGENT_MOBILE", None),
            ("NonFTTH_Mobile", "METAL_MOBILE", None), ("NonFTTH_Fixe", "OR_FIXE", None),
            ("NonFTTH_Fixe", "ARGENT_FIXE", None), ("NonFTTH_Fixe", "METAL_FIXE", None),
            ("FTTH", "OR_FIXE", None), ("NonFTTH_Fixe", "TRAINEE", None), (None, None, None)]
    got = [r.c for r in _evaluate(spark, rows)]
    assert got == [1, 1, 2, 3, 1, 2, 3, None, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=1.0, allow_nan=False), min_size=2, max_size=20))
def test_higher_percentile_never_raises_priority(spark, percentiles):
    rows = [(line, skill, p) for (line, skill) in EXPECTED for p in percentiles]
    by_pair = {}
    for r in _evaluate(spark, rows):
        by_pair.setdefault((r.line, r.skill), []).append((r.p, r.m, r.f))
    for values in by_pair.values():
        values.sort()
        for (p1, m1, f1), (p2, m2, f2) in zip(values, values[1:]):
            assert m2 <= m1 and f2 <= f1, (p1, p2)


@pytest.mark.parametrize("p", [0.3, 0.5, 0.7])
def test_fallback_never_gives_two(spark, p):
    assert all(r.f != 2 for r in _evaluate(spark, [("x", "y", math.nextafter(p, -1)), ("x", "y", p)]))
