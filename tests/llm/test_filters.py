"""Learned filters by held-out accuracy on made-up languages and insults, and URL rules by plain matching."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from routeprio.llm import language_id, toxicity, url_filter

LETTERS = {"xa": "aeioukl", "xb": "eszrtiw", "xc": "ouymnbd"}


def _text(source: random.Random, language: str, words: int) -> str:
    return " ".join("".join(source.choices(LETTERS[language], k=4)) for _ in range(words))


def test_languages_of_held_out_texts(spark, odd_documents, no_documents):
    source = random.Random(1)
    rows = [(n, _text(source, language, source.randint(5, 60)), language) for n, language in enumerate([*LETTERS] * 80)]
    labelled = [*rows[:180], (900, None, "xa"), (901, "no language", None), (902, "", "xb")]
    model = language_id.train(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    assert model.languages == ["xa", "xb", "xc"]
    found = {row["doc_id"]: row for row in language_id.predict(
        spark.createDataFrame([row[:2] for row in rows[180:]], "doc_id long, text string"), model).collect()}
    assert np.mean([found[doc_id]["lang_pred"] == language for doc_id, _, language in rows[180:]]) > 0.95
    odd = language_id.predict(odd_documents, model).collect()
    assert len(odd) == odd_documents.count()
    assert {row["lang_pred"] for row in odd if row["doc_id"] in (5, 6, 8, 9)} <= {"und", *LETTERS}
    assert all(0 <= row["score"] <= 1 for row in odd)
    kept = language_id.keep_determined(odd_documents, model)
    assert kept.schema == odd_documents.schema
    assert kept.where("text is null or text rlike '^[^a-zA-Z]*$' and text not rlike '[\\\\p{L}]'").count() == 0
    empty = language_id.train(no_documents.selectExpr("doc_id", "text", "text as lang"))
    assert {row["lang_pred"] for row in language_id.predict(odd_documents, empty).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, odd_documents):
    source = random.Random(2)
    insults = ["grobnik", "snarfle", "blotzer"]  # made up for the test
    rows, toxic = [], []
    for n in range(900):
        words = _text(source, "xa", 40).split()
        if n % 8 == 0:
            for insult in source.sample(insults, 2):
                words.insert(source.randrange(40), insult)
        rows.append((n, " ".join(words)))
        toxic.append(int(n % 8 == 0))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, toxic[n]) for n in range(500)] + [(2000, None)], "doc_id long, toxic int")
    model = toxicity.train_on_labels(documents, labels)
    found = {row["doc_id"]: row["score"] for row in toxicity.score(documents, model).collect()}
    assert np.mean([(found[n] >= 0.7) == toxic[n] for n in range(500, 900)]) > 0.97
    assert max(found[n] for n in range(900) if not toxic[n]) < 0.7
    assert toxicity.keep_civil(odd_documents, model).schema == odd_documents.schema
    assert toxicity.score(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()
    none = toxicity.train_on_labels(documents, labels.where("toxic = 0"))
    assert none.scores(pa.array(["any", None])).max() < 0.5


def test_a_thousand_rare_insults_are_learned(spark):
    source = random.Random(4)
    insults = ["gr" + "".join(source.choices("bkmptvz", k=7)) for _ in range(1000)]  # made up for the test
    rows = []
    for n in range(30_000):
        words = _text(source, "xa", 12).split()
        rows.append((n, " ".join(words if n % 6 else [*words, *source.sample(insults, 3)])))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    labels = spark.createDataFrame([(n, int(n % 6 == 0)) for n in range(24_000)], "doc_id long, toxic int")
    found = {row["doc_id"]: row["score"] for row in toxicity.score(documents, toxicity.train_on_labels(documents, labels)).collect()}
    held_out = range(24_000, 30_000)
    assert np.mean([found[n] >= 0.7 for n in held_out if n % 6 == 0]) > 0.97
    assert np.mean([found[n] >= 0.7 for n in held_out if n % 6]) < 0.01


def test_toxicity_of_no_documents(spark, no_documents):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    model = toxicity.train_on_labels(no_documents, labels)
    assert toxicity.score(no_documents, model).count() == toxicity.keep_civil(no_documents, model).count() == 0


def _plain(url: str | None, rules: dict[str, str]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(mark) for mark in "/?#" if mark in rest], default=len(rest))
    host = "".join(letter.lower() if letter.isascii() else letter for letter in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    best = None
    for rule in rules:
        site, slash, begin = rule.partition("/")
        fits = (host == site or host.endswith("." + site)) and path.startswith(slash + begin)
        if fits and (best is None or len(rule) > len(best)):
            best = rule
    return host, path, best, rules[best] if best else "allow"


def test_url_rules_equal_plain_matching(spark):
    urls = [None, "", "no-scheme.org/x", "http://Example.ORG/es/1?a#b", "http://example.org/es", "https://a.b.example.org/en/12",
            "http://example.org/en/2", "http://x.com/de/", "http://x.com/fr/\n?", "http://com/fr/", "http://xorg/", "http://org",
            "http://é.org/é#", "a://b://c.org/", "http://example.org:80/es/", "://", "http://ÀB.com/de/x", "http://.org/",
            "http://" + "a." * 50_000 + "org/x", "http://" + "a" * 50_000 + ".example.org/es/", "http://" + "b" * 20 + "example.org/es/"]
    pages = spark.createDataFrame([*enumerate(urls), (None, "http://x.org/")], "page_id long, url string")
    found = {row["page_id"]: tuple(row)[1:] for row in url_filter.judge_urls(pages, url_filter.CRAWL_RULES).collect()}
    assert found == {n: _plain(url, url_filter.CRAWL_RULES) for n, url in [*enumerate(urls), (None, "http://x.org/")]}
    assert url_filter.judge_urls(pages.limit(0), {}).count() == 0


def test_equal_digests_need_equal_strings(monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: len(text))
    array = url_filter.DigestArray(np.frombuffer(url_filter.build_digest_file({"a.x/": "allow", "b.x/": "block"}), np.uint8))
    assert array.judge(["b.x", "c.x", "z.a.x"], ["/", "/", "/q"]) == (["b.x/", None, "a.x/"], ["block", None, "allow"])
