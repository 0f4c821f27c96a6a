"""How many tokens a corpus gives at every context limit, from an exact histogram of lengths.

Documents are encoded once; all else comes from the number of documents of each
encoded length.  Sums over the lengths from a limit upward answer how many
documents are cut there, how many tokens remain, and where each quantile lies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeprio.llm import corpus
from routeprio.llm.pieces import binary_parts, library_encoder, tokenizer_file


def token_lengths(texts: DataFrame, column: str, tokenizer: str) -> DataFrame:
    """One row ``n_tokens`` for each row, by a file of the ``tokenizers`` library; a null text has 0 tokens."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in batches:
            for ids in encoder.encode(batch.column(0)):
                lengths = np.diff(binary_parts(ids)[0]).astype(np.int64) // 4
                yield pa.RecordBatch.from_arrays([pa.array(lengths)], ["n_tokens"])

    return texts.select(column).mapInArrow(measure, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens`` and the number of ``documents`` of that length."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What every occurring length means as a context limit.

    Columns: ``n_tokens`` (the limit), ``documents`` of just this length,
    ``documents_longer``, ``tokens_kept`` (all tokens if each document is cut
    at the limit), ``tokens_whole`` (tokens of the documents that fit whole),
    ``share_fitting`` (the share of documents that fit: the limit is the
    quantile of that share).  Limits between two rows keep ``tokens_kept`` of
    the lower one plus ``documents_longer`` for each further token.  An empty
    histogram gives no rows.

    d different lengths need at least d * d / 2 tokens, so even 10**13 tokens
    have under five million rows here, which one task can sum.
    """
    up_to = Window.partitionBy(F.lit(0)).orderBy("n_tokens")
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(above), F.lit(0))
    return (histogram
            .withColumn("documents_longer", longer)
            .withColumn("tokens_whole", F.sum(F.col("n_tokens") * F.col("documents")).over(up_to))
            .withColumn("fitting", F.sum("documents").over(up_to))
            .select("n_tokens", "documents", "documents_longer",
                    (F.col("tokens_whole") + F.col("n_tokens") * F.col("documents_longer")).alias("tokens_kept"),
                    "tokens_whole",
                    (F.col("fitting") / (F.col("fitting") + F.col("documents_longer"))).alias("share_fitting")))


def document_context_limits(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """``context_limits`` of all documents, with a byte-level tokenizer by default."""
    documents = corpus.read(spark, base_dir, "documents", "text")
    lengths = token_lengths(documents, "text", tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return context_limits(length_histogram(lengths))
