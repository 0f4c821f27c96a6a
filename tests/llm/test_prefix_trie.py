"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from routeprio.llm import prefix_trie

TURNS, HEADS = "conv_id long, turn int, role string, text string", "conv_id long, base_id long, head int"


def plain_trie(rows, heads) -> set[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv_id: [turn[2:] for turn in sorted(found)] for conv_id, found in turns.items()}
    rebuilt = {c: tuple(own.get(base, [])[:head] + own.get(c, [])[head:]) for c, base, head in heads}
    members = defaultdict(set)
    for c, seq in rebuilt.items():
        for depth in range(len(seq) + 1):
            members[seq[:depth]].add(c)
    out = set()
    for node, through in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = sum(not any(len(far) == len(other) + 1 and far[:len(other)] == other for far in members) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(str(c) for c in sorted(through) if rebuilt[c] == node)
        out.add((min(through), len(node), min(members[node[:-1]]) if node else None, len(through), len(children), leaves, saved,
                 sha256(ends.encode()).hexdigest()))
    return out


def built(spark, rows, heads, parts=3) -> list[tuple]:
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(parts), spark.createDataFrame(heads, HEADS))
    return [tuple(row) for row in trie.collect()]


def test_shared_and_borrowed_prefixes(spark):
    source = random.Random(1)
    rows = [(c, turn, source.choice(["user", "assistant"]), source.choice(["a b", "c", "d e f", None]))
            for c in range(1, 60) for turn in range(source.randint(1, 6))]
    rows += [(70, None, None, None), (70, 0, "user", "last"), (71, 0, "user", "own"), rows[3], (72, 0, "user", "x")]
    heads = [(c, source.randint(1, 62), source.randint(0, 4)) for c in [*range(1, 60), 70, 71]] + [(72, 500, 3)]
    found = built(spark, rows, heads)
    assert len(found) == len(set(found)) and set(found) == plain_trie(rows, heads)


def test_one_conversation_spread_over_many_parts(spark):
    """Running products of a conversation that fills most of the table, cut wherever parts end."""
    rows = [(5, turn, "user", f"turn {turn % 7}") for turn in range(300)] + [(c, 0, "user", f"turn {c % 2}") for c in (1, 2, 9)]
    heads = [(5, 5, 0), (1, 5, 40), (2, 2, 0), (9, 1, 1)]
    turns = spark.createDataFrame(rows, TURNS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        states = prefix_trie.running_products(turns.select(
            "conv_id", "turn", F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("reference"), F.lit(2).cast("long").alias("words")),
            prefix_trie.Factors())
        whole = sorted((row["place"], row["words_through"]) for row in states.where("conv_id = 5").collect())
        assert whole == [(place, 2 * place) for place in range(1, 301)]
        assert set(built(spark, rows, heads)) == plain_trie(rows, heads)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_no_conversations(spark):
    assert built(spark, [], []) == []
    assert built(spark, [(None, 1, "user", "a")], [(None, 1, 0)]) == []
