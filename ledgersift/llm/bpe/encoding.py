"""Encode and decode documents, producing the same token ids as the ``tokenizers`` library.

Each document's ids are packed into one binary value of little-endian unsigned 32-bit integers,
which training data loaders read directly.
"""

from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.arrays import flatten_list_array, pack_segments, unpack_segments
from ledgersift.llm.bpe.lexicon import Lexicon, compile_lexicon
from ledgersift.llm.bpe.merges import MAX_BATCHED_WORD_LENGTH, Merges
from ledgersift.llm.tasks import write_shared_file, text_column, with_computed_columns
from ledgersift.llm.vocabulary import most_frequent_words, word_counts
from ledgersift.llm.words import TokenizedTexts
from ledgersift.sources.scratch import checkpoint


def build_lexicon(docs: DataFrame, merges: Merges, n_words: int = 50_000) -> str:
    """Compile the most frequent repeated words in ``docs`` into a file in the shared directory.

    Returns the file path. The lexicon works with any corpus; its contents only affect performance.
    """
    is_candidate = (F.col("count") > 1) & (
        F.octet_length("word") <= MAX_BATCHED_WORD_LENGTH
    )
    counts = checkpoint(word_counts(docs, merges.split).filter(is_candidate))
    words = most_frequent_words(counts, n_words)["word"].combine_chunks()
    content = compile_lexicon(words, merges.merge(words))
    return write_shared_file(docs.sparkSession, "lexicon", ".arrow", content)


def encode_documents(
    docs: DataFrame,
    merges: Merges,
    lexicon_path: str | None = None,
    decode: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and packed ``token_ids`` columns. A null text produces no tokens.

    Words are looked up in the lexicon, falling back to byte-level BPE merging. If ``lexicon_path``
    is omitted, a lexicon is built from ``docs``. Special tokens are never inserted, but any that
    appear in the text are mapped to their ids. Set ``decode`` to also add the ``decoded`` column
    (see ``decode_documents``) in the same pass.
    """
    sc = docs.sparkSession.sparkContext
    lexicon_path = lexicon_path or build_lexicon(docs, merges)
    sc.addFile(lexicon_path)
    file_name = PurePosixPath(lexicon_path).name
    merges_bc = sc.broadcast(merges)

    def encode_batch(texts: pa.Array) -> list:
        tokens = encode_texts(
            texts, merges_bc.value, Lexicon.open(SparkFiles.get(file_name))
        )
        columns = [
            tokens.lengths,
            pack_segments(tokens.codes.astype("<u4"), tokens.offsets),
        ]
        return [*columns, _decode(merges_bc.value, columns[1])] if decode else columns

    schema = "n_tokens long, token_ids binary" + (", decoded string" if decode else "")
    return with_computed_columns(docs, text_column(), encode_batch, schema)


def decode_documents(encoded_docs: DataFrame, merges: Merges) -> DataFrame:
    """Add a ``decoded`` column of space-separated tokens, empty where ``token_ids`` is null."""
    merges_bc = encoded_docs.sparkSession.sparkContext.broadcast(merges)
    return with_computed_columns(
        encoded_docs,
        F.col("token_ids"),
        lambda ids: [_decode(merges_bc.value, ids)],
        "decoded string",
    )


def encode_texts(texts: pa.Array, merges: Merges, lexicon: Lexicon) -> TokenizedTexts:
    """Tokenize ``texts``, using token ids as the codes. Each distinct word is encoded once."""
    whitespace_tokens = TokenizedTexts.split(texts)
    words = merges.words_in(whitespace_tokens.vocabulary)
    is_known, known_ids = lexicon.translate(words.vocabulary)
    ids = pa.concat_arrays(
        [known_ids, merges.merge(words.vocabulary.filter(~is_known))]
    )
    order = (
        np.where(is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known))
        - 1
    )
    return whitespace_tokens.replaced(
        words.replaced(
            TokenizedTexts(merges.tokens, *flatten_list_array(ids.take(order)))
        )
    )


def _decode(merges: Merges, token_ids: pa.Array) -> pa.Array:
    return merges.spell(*unpack_segments(token_ids, "<u4"))
