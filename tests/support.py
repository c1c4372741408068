"""Shared Spark session and assertion helpers for the tests."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import SparkSession

from ledgersift.plans.sql import duckdb_sql
from tests.banks import SCHEMAS

# Disable broadcasts and partition coalescing so small inputs use the large-input code paths.
LARGE_INPUT_CONF = {
    "spark.ledgersift.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_local_session(default_checkpoint_dir):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(default_checkpoint_dir))
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_recent_stages(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
    return [stages.apply(i) for i in range(min(stages.size(), 300))]


def get_rows_scanned_by_stage(spark):
    """Return the number of rows each recent stage read from files and checkpoints, by stage ID."""
    return {
        stage.stageId(): stage.inputRecords() for stage in _get_recent_stages(spark)
    }


@contextmanager
def stages_of(spark):
    """Yield a list that is populated on exit with the metrics of the stages run in the block."""
    last_stage_id = max(
        (stage.stageId() for stage in _get_recent_stages(spark)), default=-1
    )
    stages = []
    yield stages
    stages.extend(
        stage for stage in _get_recent_stages(spark) if stage.stageId() > last_stage_id
    )


def collect_records(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def run_selected_queries(spark, request, queries, data_dir):
    """Run the queries needed by a fixture's selected tests and return completed futures by name.

    Queries run concurrently because planning dominates the runtime on small tables.
    """

    def run_query(name):
        return collect_records(queries[name](spark, data_dir))

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = {test.callspec.params["name"] for test in tests}
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


def index_by_key(rows, *key_columns):
    """Index a list of rows or a DataFrame by the given columns, which must form a unique key."""
    rows = rows if isinstance(rows, list) else collect_records(rows)
    keys = [
        (
            tuple(row[name] for name in key_columns)
            if key_columns[1:]
            else row[key_columns[0]]
        )
        for row in rows
    ]
    assert len(set(keys)) == len(keys)
    return dict(zip(keys, rows))


def run_reference_sql(name, data_dir):
    return run_duckdb_query(duckdb_sql(name), data_dir)


def run_duckdb_query(statement, data_dir, extra_tables=()):
    with duckdb.connect() as connection:
        for table in (*SCHEMAS, *extra_tables):
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and floating-point summation error."""
    actual, expected = (
        x if isinstance(x, list) else collect_records(x) for x in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"{list(actual[0])} != {list(expected[0])}"
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=float_columns.__contains__)

    def sort_key(row):
        values = (
            round(row[c] or 0.0, 4) + 0.0 if c in float_columns else row[c]
            for c in columns
        )
        return repr([*values, *(row[name] is None for name in columns)])

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _is_close(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def pairwise_auc(rows, score_column="risk_score"):
    positive_scores = np.array([row[score_column] for row in rows if row["label"] == 1])
    negative_scores = np.array([row[score_column] for row in rows if row["label"] == 0])
    return float((np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2)


def satisfies(account, rule):
    """Parse a human-readable rule and return whether the account satisfies it."""

    def evaluate_condition(condition):
        feature, operator, operand = condition.strip("()").split(" ", 2)
        value = account[feature]
        if operator == "is":
            return (value is None) == (operand == "null")
        if value is None:
            return operand.endswith(" or null")
        return (value <= float(operand.split()[0])) == (operator == "<=")

    return rule == "all accounts" or all(map(evaluate_condition, rule.split(" AND ")))
