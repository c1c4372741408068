"""Named queries over a directory of corpus tables, each a function of ``(spark, data_dir)``.

Each query applies one operator to a whole table and summarizes large outputs as counts and digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.bpe.encoding import encode_documents
from ledgersift.llm.bpe.merges import Merges
from ledgersift.llm.decontamination import detect_contamination
from ledgersift.llm.hmm import score_documents, train_markov_model
from ledgersift.llm.language import identify_languages, train_language_model
from ledgersift.llm.minhash import MinHashConfig, find_near_duplicates
from ledgersift.llm.neighbours import find_embedding_duplicates
from ledgersift.llm.pii.detection import find_personal_data
from ledgersift.llm.pii.training import train_tagger_on_corpus
from ledgersift.llm.quality.cotraining import classify_documents
from ledgersift.llm.sharding import assign_shards
from ledgersift.llm.substrings import remove_duplicate_substrings

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_merges(tokenizer_path: str | None = None) -> Merges:
    """Read BPE merges from ``tokenizer_path``, or else ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return Merges.read(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def minhash_duplicates(
    spark: SparkSession, data_dir: str, min_percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), MinHashConfig(min_percent)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    return encode_documents(docs, read_merges(tokenizer_path), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(1, 3))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "bigint(size(lang_spans)) AS n_spans",
    )


def markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    model = train_markov_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quality and toxicity using ``labels``; mark high-quality, non-toxic documents as kept."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scores = classify_documents(docs, labels, targets=("quality", "toxic"))
    return scores.withColumn(
        "kept", F.expr("quality_score >= 0.5 AND toxic_score <= 0.5")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain half of a ``benchmark`` item or a verbatim passage from one."""
    return detect_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""
    docs = read_corpus_table(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return find_personal_data(docs, train_tagger_on_corpus(docs)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents, and hash the remaining text."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by bytes, so no key predicts placement after growth: ``grown_shard`` is null.
    """
    return assign_shards(read_corpus_table(spark, data_dir), n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, and whether it is the one to keep."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``n_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
