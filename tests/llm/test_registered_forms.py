"""The functions that run over whole tables: what they learn from, what they return, and the pipeline's stages."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from routeprio.llm import fingerprints, language_id, toxicity
from tests.llm.conftest import sentence
from tests.llm.test_filters import LETTERS, _text

INSULTS = ["grobnik", "snarfle", "blotzer"]  # made up for the test


def made_up_corpus() -> tuple[list[tuple], list[tuple]]:
    source, documents, labels = random.Random(8), [], []
    for n in range(600):
        language = [*LETTERS][n % 3]
        words = _text(source, language, 40).split()
        if n % 5 == 0:
            words[10:10] = source.sample(INSULTS, 2)
        documents.append((n, " ".join(words), language, "s", 0))
        labels.append((n, 1, int(n % 5 == 0)))
    # A near copy, an exact copy, and texts without a language.
    documents += [(600, documents[1][1] + " more", "xb", "s", 0), (601, documents[2][1], "xc", "s", 0), (602, None, None, "s", 0), (603, "12 34", "xa", "s", 0)]
    return documents, labels


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents, labels = made_up_corpus()
    for name, rows in (("", (documents, labels)), ("none", ([], []))):
        spark.createDataFrame(rows[0], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/{name}/documents.parquet")
        spark.createDataFrame(rows[1], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/{name}/labels.parquet")
    return folder


def test_held_out_documents_teach_nothing(spark, base_dir, monkeypatch):
    seen = {}
    train = {"lang": language_id.train, "toxic": toxicity.train_on_labels}
    monkeypatch.setattr(language_id, "train", lambda docs: seen.update(lang={r["doc_id"] for r in docs.collect()}) or train["lang"](docs))
    monkeypatch.setattr(toxicity, "train_on_labels", lambda docs, labels: seen.update(
        toxic={r["doc_id"] for r in labels.collect()}) or train["toxic"](docs, labels))
    documents, _ = made_up_corpus()
    languages = {row["doc_id"]: row for row in language_id.document_languages(spark, base_dir).collect()}
    scores = {row["doc_id"]: row for row in toxicity.document_toxicity(spark, base_dir).collect()}
    assert languages.keys() == scores.keys() == {row[0] for row in documents}
    for doc_id in languages:
        remainder = zlib.crc32(str(doc_id).encode())
        assert languages[doc_id]["held_out"] == (remainder % 4 == 2)
        assert scores[doc_id]["held_out"] == (remainder % 3 == 1)
        assert scores[doc_id]["predicted"] == int(scores[doc_id]["score"] >= 0.7)
    assert not any(languages[doc_id]["held_out"] for doc_id in seen["lang"])
    assert not any(scores[doc_id]["held_out"] for doc_id in seen["toxic"])
    assert sum(languages[row[0]]["lang_pred"] == row[2] for row in documents[:600]) > 580
    assert sum(scores[n]["predicted"] == int(n % 5 == 0) for n in range(600)) > 580


def test_pipeline_drops_what_each_stage_rejects(spark, base_dir):
    pieces = corpus_pipeline.run(spark, base_dir).select("doc_id").distinct().collect()
    kept = {row["doc_id"] for row in pieces}
    clean = {n for n in range(600) if n % 5}
    assert not kept & {600, 601, 602, 603}
    assert len(kept - clean) <= 6 and len(clean - kept) <= 12


def test_pipeline_of_no_documents(spark, base_dir):
    assert corpus_pipeline.run(spark, f"{base_dir}/none").count() == 0


def test_likeness_is_the_share_of_chunks_held_in_common():
    """The same, however many texts are chunked at once."""
    zero = np.array([0])
    first = sentence(21, 3000)
    second = fingerprints.replace_second_half(first, sentence(22, 3000))
    texts = [first, second, sentence(23, 50), ""]
    together = fingerprints.Fingerprints([text.encode() for text in texts])
    for a in range(4):
        for b in range(4):
            found = together.contained(np.array([a]), together, np.array([b]))[0]
            alone = fingerprints.Fingerprints([texts[a].encode()]).contained(
                zero, fingerprints.Fingerprints([texts[b].encode()]), zero)[0]
            assert found == alone and 0 <= found <= 1
    near = together.contained(zero, together, zero + 1)[0]
    assert 0.4 < near < 0.6
    assert together.contained(zero, together, zero)[0] == 1
