"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from ledgersift.cli import main
from ledgersift.plans.catalog import named_queries
from ledgersift.sources.exports import ACCOUNTS_EXPORT, MOVEMENTS_EXPORT
from tests.banks import make_edge_case_bank, write_rows
from tests.support import assert_same_rows, run_reference_sql
from tests.test_preprocessing import ACCOUNT_FILE, MOVEMENT_FILE


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return capsys.readouterr().out

    return run_command


def test_preprocess(run, tmp_path):
    (tmp_path / ACCOUNTS_EXPORT).write_bytes(ACCOUNT_FILE.encode())
    (tmp_path / MOVEMENTS_EXPORT).write_bytes(MOVEMENT_FILE.encode())
    stdout = run(
        f"preprocess --raw-dir {tmp_path} --output {tmp_path}/out --format csv"
    )
    assert (
        "transactions.csv: 7 rows written, 1 dropped as orphan, 2 dropped as" in stdout
    )


def test_features_train_score_and_review(spark, run, awkward_dir, tmp_path):
    common_args = f"--table {tmp_path}/features.parquet --output {tmp_path}"
    run(f"features --data-dir {awkward_dir} --output {tmp_path}")
    stdout = run(f'train {common_args} --classifier decision_tree={{"max_depth":2}}')
    assert "DecisionTree(max_depth=2" in stdout
    run(f"score {common_args} --model-dir {tmp_path}")
    n_accounts = len(run_reference_sql("kyc_features", awkward_dir))
    assert (
        spark.read.parquet(f"{tmp_path}/scores.parquet").dropna().count() == n_accounts
    )
    dir_args = f"--data-dir {awkward_dir} --model-dir {tmp_path} --output {tmp_path}"
    stdout = run(f"review {dir_args} --capacity-percent 100")
    assert (
        f"{spark.read.parquet(f'{tmp_path}/queue.parquet').count()} accounts queued"
        in stdout
    )


def test_query_and_drift(spark, run, awkward_dir, tmp_path):
    output_arg = f"--output {tmp_path}"
    result_path = f"{tmp_path}/result.parquet"
    run(f"query early_life_features --data-dir {awkward_dir} {output_arg}")
    assert_same_rows(
        spark.read.parquet(result_path),
        run_reference_sql("early_life_features", awkward_dir),
    )
    run(
        f"drift --table {result_path} --date-column start_date --numeric active_days {output_arg}"
    )
    assert spark.read.parquet(f"{tmp_path}/drift_report.parquet").count() == 8


def test_stream_and_refresh(run, awkward_dir, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("arrivals")
    output_dir = tmp_path_factory.mktemp("out")
    write_rows(
        make_edge_case_bank()["raw_movements"][:50],
        "raw_movements",
        landing_dir / "new.parquet",
    )
    common_args = f"--data-dir {awkward_dir} --output {output_dir}"
    assert "week_start" in run(
        f"stream weekly-flows {common_args} --arrivals {landing_dir}"
    )
    assert (
        run(f"refresh {common_args} --delivery {landing_dir} --name may")
        == "may: merged\n"
    )
    assert (
        run(f"refresh {common_args} --delivery {landing_dir} --name may")
        == "may: was merged before\n"
    )


def test_query_reads_parameters_from_args_file(spark, run, awkward_dir, tmp_path):
    args_file = tmp_path / "arguments.txt"
    args_file.write_text(
        "--set=train_end=1700-01-01\n--set=validation_end=1700-01-01\n"
    )
    common_args = f"--data-dir {awkward_dir} --output {tmp_path}"
    result_path = f"{tmp_path}/result.parquet"
    run(f"query time_split {common_args} @{args_file}")
    splits_df = spark.read.parquet(result_path).filter("year(first_tx_date) >= 1700")
    assert {row.split for row in splits_df.collect()} == {"test"}

    run(f"query capacity_threshold {common_args} --set capacities=[7]")
    assert {row.capacity for row in spark.read.parquet(result_path).collect()} == {7}


def test_lists_all_queries_with_descriptions(run):
    descriptions = dict(
        line.split(": ", 1) for line in run("--list-queries").splitlines()
    )
    assert (
        descriptions.keys() == named_queries().keys()
        and "None" not in descriptions.values()
    )
