"""Personal data: patterns against plain regular expressions, and words that give entities away."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from routeprio.llm import personal_data
from tests.llm.conftest import sentence

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
# Made up for the test: 4111111111111111 is a well-known invalid account that passes the check digit.
PIECES = ["a.b", "@", "c.de", ".", "-", "_", "+", "1", "25", "256", " ", "0", "(", ")", "10.0.0.1", "4111111111111111", "+33 1 23 45 67 89", "é", "x@y.z"]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = [int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits))]
            if [True, kind == 1 and all(int(part) <= 255 for part in match[0].split(".")),
                12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, 9 <= len(digits) <= 15][kind]:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_patterns_find_what_plain_expressions_find(text):
    assert personal_data.pattern_spans(text) == plain_spans(text)


def test_long_runs_take_no_longer_than_their_length():
    assert personal_data.pattern_spans("x" * 2_000_000 + "@") == []
    assert personal_data.pattern_spans("9" * 2_000_000) == []


def spans_of(frame) -> Counter:
    return Counter((row["doc_id"], tuple((s["start"], s["kind"], s["end"]) for s in row["spans"])) for row in frame.collect())


def test_odd_rows_keep_their_pattern_spans(spark, odd_rows, odd_documents, no_documents):
    found = spans_of(personal_data.personal_spans(odd_documents))
    assert found == Counter((i, tuple(plain_spans(text or ""))) for i, text in odd_rows)
    assert personal_data.personal_spans(no_documents).count() == 0
    clean = personal_data.sanitise(odd_documents, personal_data.personal_spans(odd_documents))
    assert clean.columns == odd_documents.columns and clean.count() == len(odd_rows)


def test_words_that_name_an_entity_are_found_everywhere(spark):
    """Made-up people: Zarkov is only named where his address is, Bellamy also in some other texts."""
    texts = []
    for i in range(400):
        words = sentence(i, 60).split()
        if i < 12:
            words[30:30] = ["Zarkov", "zark@example.com"]
        if 12 <= i < 24:
            words[20:20] = ["Bellamy", "+33 1 23 45 67 89"]
        if 24 <= i < 60:
            words[10:10] = ["Bellamy"]
        if i == 60:
            words[5:5] = ["Zarkov"]
        texts.append((i, " ".join([*words, "the", "end"])))
    # Near copies of one text name an address again and again, which says nothing about their words.
    copied = sentence(999, 60).split()
    for i in range(400, 430):
        own = list(copied)
        own[random.Random(i).randrange(50)] = f"w{i}"
        texts.append((i, " ".join([*own[:30], "copy@example.com", *own[30:]])))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    spans = personal_data.personal_spans(documents)
    added = {(row["doc_id"], dict(texts)[row["doc_id"]][s["start"]:s["end"]], personal_data.KINDS[s["kind"]])
             for row in spans.collect() for s in row["spans"] if s["kind"] > 3}
    assert added == ({(i, "Zarkov", "removed") for i in [*range(12), 60]}
                     | {(i, "Bellamy", "generalised") for i in range(12, 60)})
    clean = {row["doc_id"]: row["text"] for row in personal_data.sanitise(documents, spans).collect()}
    assert "Zarkov" not in clean[60] and "[NAME] [PHONE]" in clean[12] and "[EMAIL]" in clean[3]
    assert clean[100] == texts[100][1]
