"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed n-grams of one to three characters.  The
document frequencies come from all training documents.  Follow-the-regularised-
leader with an elastic-net penalty fits the weights on a bounded sample, and a
temperature fitted on documents kept apart from it calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.ngrams import gram_bounds, gram_hashes, lower_code_points

BITS = 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"


def _features(codes: np.ndarray, order: int) -> np.ndarray:
    return gram_hashes(codes, order) >> np.uint32(32 - BITS)


def _grams_by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """All feature numbers of each text, repeats included."""
    for offsets, codes in lower_code_points(texts):
        orders = [(_features(codes, order), *gram_bounds(offsets, order)) for order in ORDERS]
        for row in range(len(offsets) - 1):
            yield np.concatenate([found[start[row]:end[row]] for found, start, end in orders])


@dataclass
class LanguageModel:
    """``weights`` holds, for each feature and language, its share in the score times the feature's IDF."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row a text, one column a language."""
        found = [np.zeros((0, len(self.languages)))]
        for offsets, codes in lower_code_points(texts):
            total, score = np.zeros(len(offsets) - 1), np.zeros((len(offsets) - 1, len(self.languages)))
            for order in ORDERS:
                start, end = gram_bounds(offsets, order)
                total += end - start
                full = end > start
                if full.any():
                    bounds = np.stack([start[full], end[full]], 1).ravel()
                    each = self.weights[_features(codes, order)]
                    # A closing row keeps the last bound inside the array.
                    each = np.concatenate([each, np.zeros((1, each.shape[1]), each.dtype)])
                    score[full] += np.add.reduceat(each, bounds, axis=0)[::2]
            found.append(score / np.maximum(total, 1)[:, None])
        return _softmax((np.concatenate(found) + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return raised / raised.sum(axis=1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many of all texts hold each feature, and the number of texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, rows = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.uint8), 0
        for batch in batches:
            for grams in _grams_by_text(batch.column(0)):
                seen[grams] = 1
                held += seen
                seen[grams] = 0
                rows += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(held[used], rows))],
                                         ["feature", "texts"])

    counts = texts.mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
    frequencies, total = np.zeros(1 << BITS), 0
    for feature, number in counts.collect():  # at most one row a feature
        if feature < 0:
            total = number
        else:
            frequencies[feature] = number
    return frequencies, total


def _ftrl(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int,
          rate: float, l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features by classes) and bias; one step a sample, in the order given."""
    pull, squares = np.zeros(((1 << BITS) + 1, classes)), np.zeros(((1 << BITS) + 1, classes))

    def current(rows: np.ndarray) -> np.ndarray:
        z = pull[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[rows])) / rate + l2)

    target = np.eye(classes)[labels]
    for _ in range(passes):
        for (rows, values), wanted in zip(samples, target, strict=True):
            weights = current(rows)
            slope = values[:, None] * (_softmax((values @ weights)[None])[0] - wanted)
            grown = squares[rows] + slope ** 2
            pull[rows] += slope - (np.sqrt(grown) - np.sqrt(squares[rows])) / rate * weights
            squares[rows] = grown
    weights = current(np.arange((1 << BITS) + 1))
    return weights[:-1], weights[-1]


def train(labelled: DataFrame, most_rows: int = 4_000, passes: int = 3, rate: float = 1.0,
          l1: float = 1e-4, l2: float = 1e-3) -> LanguageModel:
    """Fits a model to ``labelled`` (doc_id, text, lang).

    Rows without text or language are left out.  Document frequencies cover all
    rows; weights and temperature are fitted on the ``most_rows`` rows of
    smallest doc_id hash, the temperature on a quarter of them.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    frequencies, total = document_frequencies(labelled.select("text"))
    idf = np.log((1 + total) / (1 + frequencies)) + 1

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.unique(found, return_counts=True) for found in _grams_by_text(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([g.astype("<u4").tobytes() for g, _ in grams], pa.binary()),
                 pa.array([c.astype("<u4").tobytes() for _, c in grams], pa.binary())], ["lang", "grams", "counts"])

    sample = corpus.bounded_sample(labelled.select("doc_id", "text", "lang"), "doc_id", most_rows)
    rows = sample.mapInArrow(extract, "lang string, grams binary, counts binary").limit(most_rows).collect()
    rows.sort(key=lambda row: hash_order(row["grams"]))
    languages = sorted({row["lang"] for row in rows})
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1 << BITS, 1), np.float32), np.zeros(1))
    samples = []
    for row in rows:
        grams, counts = np.frombuffer(row["grams"], "<u4").astype(np.int64), np.frombuffer(row["counts"], "<u4")
        samples.append((np.append(grams, 1 << BITS), np.append(counts / max(1, counts.sum()) * idf[grams], 1.0)))
    labels = np.array([languages.index(row["lang"]) for row in rows])
    apart = len(rows) // 4 if len(rows) >= 40 else 0
    weights, bias = _ftrl(samples[apart:], labels[apart:], len(languages), passes, rate, l1, l2)
    model = LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias)
    if apart:
        whole = np.concatenate([weights, bias[None]])
        logits = np.stack([values @ whole[grams] for grams, values in samples[:apart]])
        model.temperature = fit_temperature(logits, labels[:apart])
    return model


def hash_order(data: bytes) -> int:
    """A fixed shuffle of the training rows."""
    import xxhash

    return xxhash.xxh64_intdigest(data)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature of least log loss among 200 from 0.01 to 10."""
    def loss(temperature: float) -> float:
        found = _softmax(logits / temperature)[np.arange(len(labels)), labels]
        return float(-np.log(np.maximum(found, 1e-12)).mean())

    return float(min(np.geomspace(0.01, 10, 200), key=loss))


def _judge(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    texts = pc.fill_null(texts, "")
    lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    found = model.probabilities(texts)
    best = found.argmax(axis=1)
    languages = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
    return languages, np.where(lettered, found[np.arange(len(best)), best], 0.0)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the calibrated probability) of each of ``documents`` (doc_id, text).

    A text that is null or holds no letter is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size: features times languages

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = _judge(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def keep_determined(documents: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text has a language of at least ``least_score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.one_at_a_time(batches):
            yield batch.filter(pa.array(_judge(shared.value, batch.column("text"))[1] >= least_score))

    return documents.mapInArrow(run, documents.schema)


def _held_out(key: str) -> F.Column:
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted languages of all documents, learned from the three quarters that are not held out."""
    documents = corpus.read(spark, base_dir, "documents", "doc_id", "text", "lang")
    model = train(documents.where(~_held_out("doc_id")))
    return predict(documents, model).select("doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score")
