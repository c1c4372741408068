"""Small corpora for tests. All texts, including any personal data in them, are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgersift.sources.tables import small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er ing st an ed wh ly sh".split(),
    "de": "sch ung ei keit ü pf ge zu ß".split(),
    "fr": "eau oi é ment que aux ç ier è".split(),
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """id group count size weight digest key node shard slot score spans row variant seeds
    tokens anchors n_tokens kept held_out lang_pred token_ids label word item""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_words(rng, n_words, lang="en"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def edited(rng, words, n_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return words


def create_documents_df(spark, rows, n_partitions=3):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples.

    ``text`` may be a string or a list of words.
    """
    records = []
    for doc_id, text, *lang in rows:
        text = " ".join(text) if isinstance(text, list) else text
        source = None if not doc_id else f"site{doc_id % 2}"
        records.append(
            (
                doc_id,
                text,
                lang[0] if lang else None,
                source,
                len(text) if text else None,
            )
        )
    return small_table(spark, records, DOCUMENTS_SCHEMA).repartition(n_partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_rows():
    """Return rows covering nulls, blank, tiny and huge texts, duplicate rows and a duplicate ID."""
    rng = random.Random(0)
    duplicate_text = " ".join(generate_words(rng, 30))
    return [
        (-3, None, "en"),
        (-2, "", "en"),
        (-1, " \t\r\n\x0b\x0c", None),
        (0, "12 ... 34", "de"),
        (None, " ".join(generate_words(rng, 20)), "en"),
        (None, None, None),
        (901, duplicate_text, "en"),
        (901, duplicate_text, "en"),
        (902, " ".join(generate_words(rng, 25, "de")), "de"),
        (902, " ".join(generate_words(rng, 25, "fr")), None),
        (903, "\N{NO-BREAK SPACE}İΣ 日本語 \U0001f600\0 é", "fr"),
        (904, " ".join(generate_words(rng, 40_000)), "en"),
        (905, "th" * 40_000, "en"),
        (2**62, "er " * 5000, "en"),
    ]


def read_table_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(output_dir, reference_dir, **tables):
    """Write the corpus tables using the schemas in ``reference_dir``. Omitted tables are empty."""
    for table_name in ("documents", "embeddings", "benchmark", "labels"):
        schema = pq.read_schema(f"{reference_dir}/{table_name}.parquet")
        table = pa.Table.from_pylist(tables.get(table_name, []), schema)
        pq.write_table(table, f"{output_dir}/{table_name}.parquet")
    return str(output_dir)


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def find_connected_components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    components = {node_id: node_id for node_id in node_ids}
    while pending_edges := [(a, b) for a, b in edges if components[a] != components[b]]:
        for a, b in pending_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
