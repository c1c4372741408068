"""Queries return the same rows on preprocessed tables as on raw tables."""

import csv
import shutil

import pytest

from ledgersift.cli import main
from ledgersift.plans.catalog import named_queries
from ledgersift.schema import ACCOUNTS, MOVEMENTS
from ledgersift.sources.exports import (
    ACCOUNTS_EXPORT,
    MOVEMENTS_EXPORT,
    normalize_header,
)
from tests.banks import make_edge_case_bank
from tests.support import assert_same_rows, run_selected_queries, run_reference_sql

QUERY_NAMES = [
    "clean_accounts",
    "clean_transactions",
    "account_aggregates",
    "master_dataset",
    "build_feature_table",
    "month_end_features",
    "score_stored_trees",
    "review_queue",
    "drift_chi2",
]
# These queries read the raw exports directly.
RAW_TABLE_QUERIES = {
    "preprocess_run_csv",
    "normalize_movement_text",
    "parse_movement_values",
    "categorize_descriptions",
    "null_placeholders",
    "cleaning_audit",
    "rejected_movements",
    "duplicate_accounts",
    "validate_raw_values",
}


@pytest.fixture(scope="module")
def on_cleaned_tables(spark, request, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("cleaned") / "bank")
    shutil.copytree(awkward_dir, output_dir, ignore=shutil.ignore_patterns("raw_*"))
    main(
        [
            "preprocess",
            "--from-parquet",
            "--raw-dir",
            awkward_dir,
            "--output",
            output_dir,
        ]
    )
    return run_selected_queries(spark, request, named_queries(), output_dir)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_preprocessed_results_match_raw_results(on_cleaned_tables, awkward_dir, name):
    assert_same_rows(
        on_cleaned_tables[name].result(), run_reference_sql(name, awkward_dir)
    )


@pytest.fixture(scope="module")
def on_tables_from_csv(spark, request, awkward_dir, tmp_path_factory):
    """Run queries on preprocessed CSV exports with an extra LABEL column and no delivery dates."""
    raw_dir = tmp_path_factory.mktemp("exports")
    output_dir = str(tmp_path_factory.mktemp("csv") / "bank")
    exports = [(ACCOUNTS_EXPORT, ACCOUNTS), (MOVEMENTS_EXPORT, MOVEMENTS)]
    for filename, layout in exports:
        headers = list(map(layout.header_of, layout.columns))
        with open(raw_dir / filename, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, delimiter=";")
            writer.writerow([*headers, "LABEL"])
            for row in make_edge_case_bank()[f"raw_{layout.kind}"]:
                writer.writerow(
                    [
                        *(
                            row.get(normalize_header(header, layout))
                            for header in headers
                        ),
                        "x",
                    ]
                )
    shutil.copytree(awkward_dir, output_dir, ignore=shutil.ignore_patterns("raw_*"))
    main(["preprocess", "--raw-dir", str(raw_dir), "--output", output_dir])
    return run_selected_queries(spark, request, named_queries(), output_dir)


@pytest.mark.parametrize("name", sorted(named_queries().keys() - RAW_TABLE_QUERIES))
def test_every_query_runs_on_tables_from_csv(on_tables_from_csv, awkward_dir, name):
    rows = on_tables_from_csv[name].result()
    if name in ("class_balance", "time_split"):
        expected = [
            row for row in run_reference_sql("time_split", awkward_dir) if row["cuenta"]
        ]
        assert {row["label"] for row in rows} == {row["label"] for row in expected}
