"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate, redact, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
fits any model it needs on its input documents. Every stage except the last preserves the input
columns. All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.expressions import temp_column_name
from ledgersift.llm.bpe.encoding import encode_documents
from ledgersift.llm.decontamination import drop_contaminated
from ledgersift.llm.language import filter_by_language, train_language_model
from ledgersift.llm.minhash import drop_near_duplicates
from ledgersift.llm.pii.detection import redact_personal_data
from ledgersift.llm.pii.training import train_tagger_on_corpus
from ledgersift.llm.queries import read_corpus_table, read_merges
from ledgersift.session import get_or_create_session
from ledgersift.sources.scratch import new_scratch_path
from ledgersift.sources.tables import write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no dominant language.

    Rows without ``lang`` are excluded from training but are filtered like any other row.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of duplicate rows.

    Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing half of a benchmark item or a verbatim passage from one.

    Rows with null text are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII in ``text`` and adjust ``n_chars`` accordingly, preserving all rows and nulls."""
    length_offset_col = temp_column_name()
    with_offset = docs.withColumn(
        length_offset_col, F.col("n_chars") - F.length("text")
    )
    redacted = redact_personal_data(with_offset, train_tagger_on_corpus(docs))
    return redacted.withColumn(
        "n_chars", F.col(length_offset_col) + F.length("text")
    ).drop(length_offset_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens`` and packed ``token_ids`` to every row. Null text yields no tokens.

    ``decoded_sha256`` lets consumers verify that the ids decode to the original text.
    """
    encoded = encode_documents(docs, read_merges(), decode=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Output goes to ``output_dir``, or by default to a new shared scratch directory.
    """
    docs = read_corpus_table(spark, sf_dir)
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}.parquet")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder for each stage's table")
    arguments = parser.parse_args()
    run(get_or_create_session(), arguments.data_dir, arguments.output)
