"""Fingerprints and similarity joins against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from routeprio.llm import embedding_dedup, fingerprints, ngram_join
from tests.llm.conftest import sentence


def test_fingerprints_follow_the_order_of_ids(odd_documents, odd_rows, no_documents):
    ordered = sorted(odd_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, (row[1] or "").encode()))
    expected = Counter()
    for place, (doc_id, text) in enumerate(ordered):
        edited = fingerprints.replace_second_half(text or "", ordered[(place + 1) % len(ordered)][1] or "")
        expected[doc_id, len(text or ""), hashlib.sha256(edited.encode()).hexdigest(),
                 fingerprints.fingerprint(text), fingerprints.fingerprint(edited)] += 1
    for rows_per_slice, most_chars in ((4, 50), (1000, 10**6)):
        found = fingerprints.against_successors(odd_documents, rows_per_slice, most_chars).collect()
        assert Counter(tuple(row)[:5] for row in found) == expected
        assert all(0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1 for row in found)
    assert fingerprints.against_successors(no_documents).count() == 0


def test_chunks_survive_a_shift():
    text = sentence(8, 2000)
    both = fingerprints.Fingerprints([text.encode(), ("A new start. " + text).encode(), sentence(9, 2000).encode(), b""])
    near = both.contained(np.array([0, 0, 3, 0, 3]), both, np.array([1, 2, 3, 0, 0]))
    assert near[0] > 0.95
    assert near[1] < 0.05
    assert near[2:].tolist() == [1, 1, 0]


def _brute_force(rows: list[tuple], threshold: float) -> tuple[list[int], list[int]]:
    """Links of each row, and the smallest row number reachable."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links, label = [0] * len(rows), list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            either = len(sets[a] | sets[b])
            if sets[a] == sets[b] or len(sets[a] & sets[b]) >= threshold * either > 0:
                links[a] += 1
                links[b] += 1
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if at == old else at for at in label]
    return links, label


def near_copies() -> list[tuple]:
    """Made-up texts: a large group of near copies, chains, exact copies, and texts of their own."""
    source, base, rows = random.Random(1), sentence(20, 120).split(), []
    for number in range(60):
        words = list(base)
        words[source.randrange(120)] = f"changed{number}"
        rows.append((number, " ".join(words)))
    rows += [(100 + n, sentence(20 + n % 20, 60)) for n in range(60)]
    rows += [(200 + n, " ".join(base[5 * n:] + sentence(21, 30).split()[:5 * n])) for n in range(6)]
    return [*rows, (300, "Too SHORT"), (301, "too, short!"), (302, "other"), (303, None), (304, "--")]


def test_document_links_equal_brute_force(spark):
    rows = near_copies()
    links, label = _brute_force(rows, 0.8)
    found = {row["doc_id"]: row for row in
             ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block_ngrams=2_000).collect()}
    for place, (doc_id, _) in enumerate(rows):
        assert (found[doc_id]["n_links"], found[doc_id]["class_id"]) == (links[place], rows[label[place]][0]), doc_id
        assert found[doc_id]["kept"] == (label[place] == place)


def test_links_count_once_if_blocks_stay_empty(spark):
    # Two near copies each, larger together than a block: often both are dealt to the same one.
    rows = [(2 * n + more, sentence(50 + n, 60) + " more" * more) for n in range(20) for more in (0, 1)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block_ngrams=60)
    assert {row["doc_id"]: row["n_links"] for row in found.collect()} == dict.fromkeys(range(40), 1)


def test_all_pairs_of_a_group_are_compared(spark):
    # With so low a recall many pairs share no band, but others gather them.
    rows = near_copies()[:60]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.5)
    assert [row["n_links"] for row in found.orderBy("doc_id").collect()] == _brute_force(rows, 0.8)[0]


def test_pages_of_a_template_form_no_group(spark):
    # Made-up pages: two thirds of each are the same words, which gives any two a similarity of about 0.49.
    template = sentence(60, 100)
    rows = [(n, f"{template} {sentence(1000 + n, 50)}") for n in range(600)]
    rows += [(1000 + n, f"{text} more") for n, text in rows[:5]]
    bands, width = ngram_join.choose_bands(0.8, 0.995)
    signed = ngram_join.signatures(spark.createDataFrame(rows, "doc_id long, text string"), 5, bands * width)
    for block_rows in (4_000, 7):
        groups = ngram_join.candidate_groups(signed, 0.8, bands, width, block_rows)
        found = groups.join(signed, groups["node"] == signed["set_key"]).groupBy("group").agg(F.sort_array(F.collect_list("doc_id")))
        assert sorted(row[1] for row in found.collect()) == [[n, 1000 + n] for n in range(5)]


def test_links_at_the_threshold_are_found(spark):
    # Each text has a partner with a similarity of 175 / 217 n-grams, and no other link to help.
    rows = [(2 * n + more, " ".join(sentence(3000 + n, 221).split()[21 * more:200 + 21 * more])) for n in range(1000) for more in (0, 1)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_links = 1").count() >= 0.99 * len(rows)


def test_one_row_of_each_class_stays(spark, odd_documents, odd_rows, no_documents):
    kept = ngram_join.keep_one(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len(set(_brute_force(odd_rows, 0.8)[1]))
    assert ngram_join.keep_one(no_documents).count() == 0
    clashing = odd_documents.withColumnsRenamed({"task": "kept_id", "number": "kept_key"})
    assert ngram_join.keep_one(clashing).columns == clashing.columns


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.995), (0.5, 0.9), (1.0, 0.99)):
        bands, width = ngram_join.choose_bands(threshold, recall)
        assert bands * width <= 256
        assert 1 - (1 - threshold ** width) ** bands >= recall


def test_embedding_links_equal_brute_force(spark):
    source = np.random.default_rng(3)
    centres = source.normal(size=(30, 16))
    vectors = np.concatenate([centres[n % 30] + source.normal(size=16) * 0.1 * (n % 4) for n in range(300)]).reshape(-1, 16)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 40, axis=0)])
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None, *[1.0] * 15]), (904, [float("nan")] * 16), (905, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = {row["vec_id"]: row for row in embedding_dedup.near_duplicates(table, recall=0.999, block_rows=50).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    recalled = sum(found[n]["n_links"] for n in range(len(rows))) / (near.sum() - len(rows))
    assert 0.98 <= recalled <= 1
    assert all(found[n]["n_links"] < near[n].sum() for n in range(len(rows)))
    for vec_id, _ in odd:
        assert tuple(found[vec_id]) == (vec_id, 0, vec_id, True)
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_vectors_link_with_those_of_their_own_length(spark):
    source = np.random.default_rng(6)
    rows = []
    for kind, (length, count) in enumerate([(16, 300), (24, 200), (8, 20), (3, 2)]):
        vectors = source.normal(size=(count // 2, length)) * 10.0 ** source.integers(-170, 170, (count // 2, 1))
        # Each vector comes twice, the second time longer.
        rows += [(1000 * kind + n, (vectors[n // 2] * (1 + n % 2)).tolist()) for n in range(count)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {row["vec_id"]: row for row in embedding_dedup.near_duplicates(table, threshold=0.99).collect()}
    assert all(tuple(found[vec_id])[1:3] == (1, vec_id - vec_id % 2) for vec_id, _ in rows)


def test_embeddings_of_a_common_direction_are_found(spark):
    source = np.random.default_rng(5)

    def units(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    # Any two of these vectors have a cosine of about 0.6; every second one gets a partner at 0.9 to 0.92.
    common = units(source.normal(size=(1, 64)))
    first = units(0.6 ** 0.5 * common + 0.4 ** 0.5 * units(source.normal(size=(3000, 64))))
    cosines = source.uniform(0.9, 0.92, (1500, 1))
    aside = source.normal(size=(1500, 64)) * 0.4 ** 0.5 + source.normal(size=(1500, 1)) * common
    aside = units(aside - (aside * first[:1500]).sum(axis=1, keepdims=True) * first[:1500])
    vectors = np.concatenate([first, cosines * first[:1500] + (1 - cosines ** 2) ** 0.5 * aside])
    near = vectors @ vectors.T >= 0.9
    table = spark.createDataFrame([(n, vector.tolist()) for n, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = sum(row["n_links"] for row in embedding_dedup.near_duplicates(table).collect())
    assert 0.97 <= found / (near.sum() - len(vectors)) <= 1
