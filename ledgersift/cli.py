"""Run the jobs from a shell or a scheduler: ``python -m ledgersift <command> --help``."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from ledgersift.drift.report import write_drift_report
from ledgersift.explain.handover import CAPACITY_PERCENT, export_review_queue
from ledgersift.explain.saved import write_explanations
from ledgersift.features import splits
from ledgersift.features.table import write_feature_table
from ledgersift.models import jobs as model_jobs
from ledgersift.models.classifiers import CLASSIFIERS, Classifier
from ledgersift.models.inputs import Features
from ledgersift.models.trees import BOOSTED, load_trees
from ledgersift.plans.catalog import named_queries
from ledgersift.plans.ledger import Ledger
from ledgersift.preprocessing.jobs import preprocess_exports, preprocess_tables
from ledgersift.schema import AS_OF, TRAIN_END
from ledgersift.session import get_or_create_session
from ledgersift.sources import quarantine
from ledgersift.sources.exports import OVERLONG_MODES
from ledgersift.sources.tables import FORMATS, write_table
from ledgersift.streaming.accounts import AggregateStream, RiskScoreStream
from ledgersift.streaming.alerts import VelocityAlertStream
from ledgersift.streaming.cleaning import AccountStream, TransactionStream
from ledgersift.streaming.job import StreamJob
from ledgersift.streaming.running import IncrementalMasterTable
from ledgersift.streaming.weekly import DriftMonitorStream, WeeklyFlowStream

STREAMS: dict[str, Callable[[Ledger, str], StreamJob]] = {
    "accounts": lambda ledger, folder: AccountStream(ledger.spark, folder),
    "transactions": lambda ledger, folder: TransactionStream(ledger.keys, folder),
    "aggregates": lambda ledger, folder: AggregateStream(ledger.keys, folder),
    "weekly-flows": lambda ledger, folder: WeeklyFlowStream(ledger.keys, folder),
    "alerts": lambda ledger, folder: VelocityAlertStream(ledger.keys, folder),
    "drift": lambda ledger, folder: DriftMonitorStream(
        ledger.keys, folder, ledger.raw_movements
    ),
    "scores": lambda ledger, folder: RiskScoreStream(
        ledger.accounts, folder, load_trees(ledger.table("model_trees"), BOOSTED)
    ),
}


def preprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the two raw exports into account, transaction and master tables."""
    if args.from_parquet:
        raw = Ledger(spark, args.raw_dir)
        tables = preprocess_tables(
            raw.raw_accounts,
            raw.raw_movements,
            args.output,
            args.format,
            as_of=args.as_of,
        )
    else:
        reading = not args.single_line, args.overlong
        tables = preprocess_exports(
            spark, args.raw_dir, args.output, args.format, args.as_of, *reading
        )
    print(tables)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the sound records of the two raw exports as text, and quarantine the others."""
    quarantine.load_exports(spark, args.raw_dir, args.output, args.strict)
    spark.read.parquet(f"{args.output}/files.parquet").show(truncate=False)


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one row of features per account."""
    ledger = Ledger(spark, args.data_dir, args.as_of)
    write_feature_table(
        ledger.accounts, ledger.postings, ledger.reviews, args.output, args.as_of
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a feature table, and save the best model with its test metrics."""
    model_jobs.train_model(
        spark.read.parquet(args.table),
        Features(args.numeric, args.categorical),
        args.output,
        args.classifier or model_jobs.DEFAULT_CANDIDATES,
        args.split,
        args.seed,
    )
    spark.read.parquet(f"{args.output}/test_metrics.parquet").show(
        truncate=False, vertical=True
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a feature table, or a table of delivered files, with a saved model."""
    job = model_jobs.score_deliveries if args.delivered else model_jobs.score_accounts
    job(spark.read.parquet(args.table), args.model_dir, args.output)


def review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Queue as many accounts as the team can review, with a saved model's reasons for each."""
    ledger = Ledger(spark, args.data_dir)
    accounts = write_feature_table(
        ledger.accounts, ledger.postings, ledger.reviews, args.output
    )
    export_review_queue(
        accounts, ledger.reviews, args.model_dir, args.output, args.capacity_percent
    )
    spark.read.parquet(f"{args.output}/threshold.parquet").show(
        truncate=False, vertical=True
    )
    print(spark.read.parquet(f"{args.output}/queue.parquet").count(), "accounts queued")


def explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every account's contributions, and any decision paths, under a saved model."""
    write_explanations(spark.read.parquet(args.table), args.model_dir, args.output)


def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test which columns of a table drifted in each quarter after a baseline period."""
    table = spark.read.parquet(args.table)
    watched = Features(args.numeric, args.categorical)
    report = write_drift_report(
        table, watched, args.baseline_end, args.output, args.date_column
    )
    report.filter("drifted").show(truncate=False)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of postings into a stored master table, which is created if need be."""
    ledger = Ledger(spark, args.data_dir)
    master = IncrementalMasterTable(spark, args.output)
    master.create(ledger.all_accounts, ledger.raw_movements)
    is_new = master.merge(args.name, spark.read.parquet(args.delivery))
    print(f"{args.name}: {'merged' if is_new else 'was merged before'}")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    job = STREAMS[args.name](Ledger(spark, args.data_dir), args.output)
    if args.every:
        job.start(
            args.arrivals, args.files_per_batch, processingTime=args.every
        ).awaitTermination()
    else:
        job.drain(args.arrivals, args.files_per_batch).show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or store them all."""
    function = named_queries()[args.name]
    settings = dict(args.set)
    if "output_dir" in inspect.signature(function).parameters:
        settings["output_dir"] = args.output
    rows = function(spark, args.data_dir, **settings)
    if args.output:
        write_table(rows, f"{args.output}/result.parquet")
    else:
        rows.show(args.rows, truncate=60)


def _classifier(text: str) -> Classifier:
    name, _, settings = text.partition("=")
    if name not in CLASSIFIERS:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(CLASSIFIERS)}")
    return CLASSIFIERS[name](**json.loads(settings or "{}"))


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    is_date = re.fullmatch(r"\d{4}-\d\d-\d\d", value)
    return name, date.fromisoformat(value) if is_date else json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgersift",
        description="Money-mule risk analytics.",
        epilog="@FILE stands for the arguments in that file, one on each line.",
        fromfile_prefix_chars="@",
    )
    parser.set_defaults(job=None)
    parser.add_argument(
        "--list-queries", action="store_true", help="say what each query does"
    )
    parser.add_argument(
        "--log-level", default="WARNING", choices=logging.getLevelNamesMapping()
    )
    commands = parser.add_subparsers(metavar="command")

    def command(job: Callable, *inputs: str, needs_output: bool = True) -> Callable:
        sub = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for option in inputs:
            sub.add_argument(option, required=True)
        sub.add_argument("--output", required=needs_output, help="folder to write into")
        return sub.add_argument

    option = command(preprocess, "--raw-dir")
    option("--format", default="auto", choices=FORMATS)
    option("--as-of", default=AS_OF, type=date.fromisoformat)
    option(
        "--from-parquet",
        action="store_true",
        help="read the raw tables, not the CSV files",
    )
    option("--single-line", action="store_true", help="no field holds a line break")
    option(
        "--overlong",
        default="refuse",
        choices=OVERLONG_MODES,
        help="if fields are too many",
    )

    option = command(load, "--raw-dir")
    option("--strict", action="store_true", help="fail on the first malformed record")

    option = command(features, "--data-dir")
    option("--as-of", default=AS_OF, type=date.fromisoformat)

    option = command(train, "--table")
    option("--numeric", nargs="*", default=model_jobs.TABLE_FEATURES.numeric)
    option("--categorical", nargs="*", default=model_jobs.TABLE_FEATURES.categorical)
    option(
        "--classifier",
        action="append",
        type=_classifier,
        metavar="NAME[=JSON_SETTINGS]",
    )
    option(
        "--split",
        nargs=3,
        type=int,
        default=splits.SPLIT_PERCENTAGES,
        metavar="PERCENT",
    )
    option("--seed", type=int, default=splits.SEED)

    option = command(score, "--table", "--model-dir")
    option(
        "--delivered",
        action="store_true",
        help="the table holds CSV files, not features",
    )

    command(explain, "--table", "--model-dir")

    option = command(review, "--data-dir", "--model-dir")
    option(
        "--capacity-percent",
        type=float,
        default=CAPACITY_PERCENT,
        help="of all accounts",
    )

    option = command(drift, "--table", "--date-column")
    option("--numeric", nargs="*", default=())
    option("--categorical", nargs="*", default=())
    option("--baseline-end", default=TRAIN_END, type=date.fromisoformat)

    command(refresh, "--data-dir", "--delivery", "--name")

    option = command(stream, "--data-dir", "--arrivals")
    option("name", choices=STREAMS)
    option("--files-per-batch", type=int)
    option("--every", metavar="INTERVAL", help="keep running, e.g. every '5 minutes'")

    option = command(query, "--data-dir", needs_output=False)
    option(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    option(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="PARAMETER=DATE_OR_JSON",
    )
    option("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(args.log_level)
    if args.list_queries:
        for name, function in named_queries().items():
            print(f"{name}: {function.__doc__}")
    elif args.job:
        args.job(get_or_create_session(), args)
    else:
        parser.error("name a command")
