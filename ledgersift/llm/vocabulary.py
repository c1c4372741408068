"""Corpus-wide word counts, with a bounded top-N list that can be collected to the driver."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.tasks import CHUNK_BYTES, map_chunks, text_column
from ledgersift.llm.words import TokenizedTexts


def word_counts(
    docs: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts]
) -> DataFrame:
    """Tokenize the documents and return each distinct ``word`` with its ``count``."""

    def count_words(chunk: pa.RecordBatch) -> list:
        words = tokenize(chunk["text"])
        return [
            words.vocabulary,
            np.bincount(words.codes, minlength=len(words.vocabulary)),
        ]

    partial_counts = map_chunks(
        docs.select(text_column()), count_words, "word string, n long", 2 * CHUNK_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("count"))


def most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` rows of materialized ``word_counts``, by descending count then word.

    A histogram of the counts gives the minimum qualifying count, so less frequent words are never
    sorted or transferred.
    """
    histogram = (
        counts.groupBy("count").agg(F.count("*")).orderBy(F.desc("count")).limit(limit)
    )
    min_count = n_words = 0
    for min_count, n_tied in histogram.collect():
        n_words += n_tied
        if n_words >= limit:
            break
    top_words = (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
    )
    return top_words.toArrow()
