"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Nobody confirms that the rest of a corpus is clean, so it serves as unlabelled
text.  The risk of a classifier is then that on toxic examples, weighted by the
share of toxic texts, plus that of calling unlabelled texts toxic, less the part
that the toxic texts among them cause.  This last difference is never negative
in truth; where the sample makes it so, training steps back instead of fitting
noise.

A text's features are the words it holds.  Those are used that toxic examples hold
far more often than all other text does, beyond what chance would give.  How often
other text holds them is counted over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.ngrams import SpanHasher, lower_code_points, word_bounds

_TABLE_BITS = 20
#: A telling word is held by toxic texts at least so many times as often as by clean ones.
PURITY = 10
_HASHER = SpanHasher()


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of texts, the hashes of their lower-case words, and the number of the first word of each."""
    for offsets, codes in lower_code_points(texts):
        starts, ends = word_bounds(offsets, codes)
        yield _HASHER.hashes(codes, starts, ends), np.searchsorted(starts, offsets)


class Vocabulary:
    """Known words, given by their hashes in ascending order."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        # Most words are ruled out by one look at a bitmap of the hashes' first bits.
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.words >> np.uint64(64 - _TABLE_BITS)] = True

    def held(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which texts hold which known words, each pair once: numbers of texts and of words."""
        places = np.flatnonzero(self.table[hashes >> np.uint64(64 - _TABLE_BITS)])
        if not len(places):
            return places, places
        word = np.minimum(np.searchsorted(self.words, hashes[places]), len(self.words) - 1)
        known = self.words[word] == hashes[places]
        row = np.searchsorted(bounds, places[known], "right") - 1
        pairs = np.unique(row * len(self.words) + word[known])
        return pairs // len(self.words), pairs % len(self.words)


@dataclass
class ToxicityModel:
    """``vocabulary``: the telling words; ``weights``: what each adds to the log odds."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        found = [np.zeros(0)]
        for hashes, bounds in _words(texts):
            row, word = self.vocabulary.held(hashes, bounds)
            found.append(np.bincount(row, self.weights[word], len(bounds) - 1))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found) + self.bias, -500, 500)))


def distinct_words(texts: pa.Array) -> list[np.ndarray]:
    """The distinct word hashes of each text."""
    return [np.unique(hashes[a:b]) for hashes, bounds in _words(texts)
            for a, b in zip(bounds, bounds[1:], strict=False)]


def _sampled_words(texts: DataFrame, most: int) -> list[np.ndarray]:
    """Distinct word hashes of each text of a bounded sample of (doc_id, text)."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [found.astype("<u8").tobytes() for found in distinct_words(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["words"])

    sample = corpus.bounded_sample(texts.select("doc_id", "text"), "doc_id", most)
    return [np.frombuffer(row["words"], "<u8") for row in sample.mapInArrow(extract, "words binary").limit(most).collect()]


def document_counts(texts: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all ``texts`` each word occurs, and the number of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(Vocabulary(words))  # words of a bounded sample

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for hashes, bounds in _words(batch.column("text")):
                counts[:-1] += np.bincount(shared.value.held(hashes, bounds)[1], minlength=len(words))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["word", "texts"])

    summed = texts.select("text").mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    counts = np.zeros(len(words) + 1, np.int64)
    for word, found in summed.collect():
        counts[word] = found
    return counts[:-1], int(counts[-1])


def repeated_words(examples: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words that several examples hold, in ascending order, and how many do.

    Copies of one text count once; near copies mostly share their three smallest hashes.
    """
    alike: dict[tuple, list[np.ndarray]] = {}
    for found in examples:
        alike.setdefault(tuple(found[:3].tolist()), []).append(found)
    words, held = np.unique(np.concatenate([np.unique(np.concatenate(group)) for group in alike.values()]), return_counts=True)
    return words[held > 1], held[held > 1]


def telling_words(held: np.ndarray, examples: int, background: np.ndarray, texts: int, prior: float, by_chance: float = 0.1) -> np.ndarray:
    """Which words are signs of toxicity.

    ``held`` of the toxic ``examples`` hold a word, and ``background`` of all ``texts``.
    All texts hold toxic ones too; taking out their share leaves how often clean
    texts hold a word.  A word must be ``PURITY`` times as frequent in toxic texts, as far as the
    counts can tell, and so frequent there that chance would give ``by_chance`` such words at most.
    """
    of_toxic, share = held / examples, prior * texts / examples
    # One standard deviation of the difference of both counts is given to the word.
    clean = np.maximum(background - share * held - np.sqrt(background + share ** 2 * held), 0) / max((1 - prior) * texts, 1e-6)
    expected = examples * np.maximum(background - share * held, 1) / texts
    # Chernoff's bound on a Poisson variable that reaches ``held`` where ``expected`` is its mean.
    surprise = np.where(held > expected, held * np.log(held / expected) - held + expected, 0)
    return (of_toxic > PURITY * clean) & (surprise > np.log(max(1, len(held)) / by_chance))


def fit(toxic: tuple[np.ndarray, np.ndarray, int], other: tuple[np.ndarray, np.ndarray, int], words: int, prior: float,
        steps: int = 400, rate: float = 0.05, l2: float = 3e-6) -> tuple[np.ndarray, float]:
    """Weights and bias of least non-negative positive-unlabelled risk, by Adam on the logistic loss.

    ``toxic`` and ``other`` tell which confirmed and which unlabelled texts hold which
    words (as ``Vocabulary.held``), and how many texts there are.
    All words were chosen as signs of toxicity, so no weight falls below 0.
    """
    weights = np.zeros(words + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))

    def odds(texts: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
        return np.bincount(texts[0], weights[texts[1]], texts[2]) + weights[-1]

    def slope(texts: tuple[np.ndarray, np.ndarray, int], by: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(texts[1], by[texts[0]], words), by.sum()) / max(1, texts[2])

    for step in range(1, steps + 1):
        of_toxic, of_other = odds(toxic), odds(other)
        clean_risk = np.logaddexp(0, of_other).mean() - prior * np.logaddexp(0, of_toxic).mean()
        clean_slope = slope(other, sigmoid(of_other)) - prior * slope(toxic, sigmoid(of_toxic))
        change = prior * slope(toxic, sigmoid(of_toxic) - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        change[:-1] += l2 * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * change, 0.999 * spread + 0.001 * change ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights[:-1], float(weights[-1])


def train(toxic: DataFrame, unlabelled: DataFrame, prior: float, most_toxic: int = 8_000,
          most_unlabelled: int = 16_000) -> ToxicityModel:
    """Fits a model to confirmed toxic and to unlabelled texts (doc_id, text).

    ``prior`` is the share of toxic texts among the unlabelled.  Words are looked for in at most
    ``most_toxic`` examples and judged by how many of all ``unlabelled`` texts hold them; every
    word that is a sign is used.  Their weights are fitted on these examples and on ``most_unlabelled``
    texts, the ones of smallest doc_id hash.  Without a toxic example every text scores 0.5 * prior or less.
    """
    examples = _sampled_words(toxic, most_toxic)
    if not examples:
        return ToxicityModel(Vocabulary(np.zeros(0, np.uint64)), np.zeros(0), float(np.log(max(prior, 1e-6) / (2 + prior))))
    words, held = repeated_words(examples)
    background, texts = document_counts(unlabelled, words)
    vocabulary = Vocabulary(words[telling_words(held, len(examples), background, max(1, texts), prior)])

    def presence(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        return (*vocabulary.held(np.concatenate([np.zeros(0, np.uint64), *found]), np.cumsum([0, *map(len, found)])), len(found))

    weights, bias = fit(presence(examples), presence(_sampled_words(unlabelled, most_unlabelled)), len(vocabulary.words), prior)
    return ToxicityModel(vocabulary, weights, bias)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity ``score`` of each of ``documents`` (doc_id, text); a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # words of a bounded sample

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_civil(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.one_at_a_time(batches):
            yield batch.filter(pa.array(shared.value.scores(batch.column("text")) < threshold))

    return documents.mapInArrow(run, documents.schema)


def train_on_labels(documents: DataFrame, labels: DataFrame, most_toxic: int = 8_000) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic: 1 or 0); the prior is their share of toxic ones."""
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    confirmed = known.where("toxic = 1").select("doc_id").distinct()
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    # The examples are chosen by id, so that only their ids, at most most_toxic, meet the texts.
    found = confirmed.join(texts.select("doc_id"), "doc_id", "left_semi")
    chosen = F.broadcast(corpus.bounded_sample(found, "doc_id", most_toxic))
    return train(texts.join(chosen, "doc_id", "left_semi"), texts, prior, most_toxic)


def _held_out(key: str) -> F.Column:
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of all documents, learned from the two thirds of the labels that are not held out."""
    documents = corpus.read(spark, base_dir, "documents", "doc_id", "text")
    labels = corpus.read(spark, base_dir, "labels", "doc_id", "toxic")
    model = train_on_labels(documents, labels.where(~_held_out("doc_id")))
    return score(documents, model).select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                                          (F.col("score") >= threshold).cast("int").alias("predicted"))
