"""The command line: one subcommand per job."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.jobs.analysis import SECTION_METRICS, run_analysis
from vitalpanel.jobs.group_means import GroupMeans
from vitalpanel.jobs.loading import ingest_new_files
from vitalpanel.jobs.promotion import promote_best_model
from vitalpanel.jobs.regression import (
    DEFAULT_SETTINGS,
    RegressionSettings,
    run_regression,
)
from vitalpanel.jobs.revising import RecordTable
from vitalpanel.jobs.scoring import read_latest_responses, score_requests
from vitalpanel.jobs.studies import STUDIES, run_study
from vitalpanel.operators.cleaning import clean
from vitalpanel.operators.outliers import SigmaRule
from vitalpanel.operators.summary import Summary
from vitalpanel.plans.catalog import all_queries
from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import FEATURE_SETS
from vitalpanel.regression.predictor import Predictor
from vitalpanel.session import build_session
from vitalpanel.sources.csv_files import stream_inbox
from vitalpanel.sources.store import Store
from vitalpanel.sources.tables import (
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    REVISION_SCHEMA,
    stream_parquet,
)
from vitalpanel.streaming import intake, models, revisions

SHOW_MAX_ROWS = 30
SHOW_TRUNCATE_WIDTH = 40
BATCH_BYTES = 64 * 2**30

# Each streaming job, the schema of its Parquet input (None for an inbox), and the option it needs.
STREAMS = {
    "load": (intake.load_rows, None, None),
    "yearly_stats": (intake.yearly_stats, RECORD_SCHEMA, None),
    "daily_intake": (intake.daily_intake, RECORD_SCHEMA, None),
    "refit": (models.refit_per_group, RECORD_SCHEMA, None),
    "versions": (revisions.latest_versions, REVISION_SCHEMA, None),
    "alerts": (revisions.outlier_alerts, REVISION_SCHEMA, "records"),
    "daily_error": (models.daily_error, REVISION_SCHEMA, "model"),
    "answers": (models.answer_requests, REQUEST_SCHEMA, "model"),
}

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = _build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.command(
        SparkSession.getActiveSession() or build_session("vitalpanel", settings), args
    )


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Run the exploratory analysis on CSV files and store its tables."""
    report = run_analysis(
        spark, args.csv, args.output, by_header=args.by_header, sep=args.sep
    )
    _show_tables(report, [*SECTION_METRICS, "outlier_rows"])


def regress(spark: SparkSession, args: Namespace) -> None:
    """Fit an elastic net on CSV files and store its diagnostics and predictions."""
    net = ElasticNet(args.penalty, args.l1_share)
    features = FEATURE_SETS[args.features]
    settings = RegressionSettings(
        net, args.max_iterations, args.train_share, args.seed, args.spark_ml, features
    )
    report = run_regression(
        spark, args.csv, args.output, settings, by_header=args.by_header, sep=args.sep
    )
    _show_tables(report, ["run", "coefficients", "history", "metrics", "predictions"])


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the new deliveries of an inbox into a table and a quarantine."""
    _show("ledger", ingest_new_files(spark, args.inbox, args.output).read("ledger"))


def revise(spark: SparkSession, args: Namespace) -> None:
    """Apply revisions to the records and refresh the means by year, race and sex."""
    records = RecordTable(spark.read.parquet(args.records), f"{args.output}/records")
    means = GroupMeans(records, f"{args.output}/means")
    before = means.refresh()
    records.apply(spark.read.parquet(args.revisions))
    _show("means", means.compare(before, means.refresh()))


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on records and save it with its vocabulary."""
    net = ElasticNet(args.penalty, args.l1_share)
    predictor = Predictor.train(spark.read.parquet(args.records), net)
    predictor.save(args.model)
    _show("coefficients", predictor.model.terms(spark))


def promote(spark: SparkSession, args: Namespace) -> None:
    """Retrain with new CSV files, and put the best model into service."""
    report = promote_best_model(
        spark.read.parquet(args.records), args.csv, args.model, args.output
    )
    _show_tables(report, ["scores", "decision"])


def score(spark: SparkSession, args: Namespace) -> None:
    """Answer requests with a saved model."""
    answers = score_requests(spark.read.parquet(args.requests), args.model, args.output)
    _show("outcomes", read_latest_responses(answers).groupBy("status").count())


def study(spark: SparkSession, args: Namespace) -> None:
    """Run a study of the records and store all its tables."""
    for name, table in run_study(
        args.name, spark.read.parquet(args.records), args.output
    ).items():
        _show(name, table)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that appear in a folder."""
    make_job, schema, option = STREAMS[args.name]
    if option and not getattr(args, option):
        raise SystemExit(f"The stream '{args.name}' needs --{option}.")
    fixed = []
    if option == "model":
        fixed.append(Predictor.load(spark, args.model))
    elif option == "records":
        fixed.append(
            SigmaRule.learn(Summary.of(clean(spark.read.parquet(args.records)), ()))
        )

    if schema:
        rows = stream_parquet(
            spark, args.folder, schema, maxBytesPerTrigger=args.batch_bytes
        )
    else:
        rows = stream_inbox(spark, args.folder, maxBytesPerTrigger=args.batch_bytes)
    job = make_job(rows, args.output, *fixed)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
        _show(args.name, job.read())


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(args.name, result)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vitalpanel")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subcommands = parser.add_subparsers(required=True)

    def add(command: Command, *paths: str, names: Iterable[str] = ()) -> ArgumentParser:
        subcommand = subcommands.add_parser(command.__name__, help=command.__doc__)
        subcommand.set_defaults(command=command)
        if names:
            subcommand.add_argument(
                "name", choices=names, metavar="name", help="%(choices)s"
            )
        for path in paths:
            subcommand.add_argument(path)
        return subcommand

    analysing = add(analyse, "csv", "output")
    regressing = add(regress, "csv", "output")
    add(load, "inbox", "output")
    add(revise, "records", "revisions", "output")
    training = add(train, "records", "model")
    add(promote, "records", "csv", "model", "output")
    add(score, "model", "requests", "output")
    add(study, "records", "output", names=STUDIES)
    streaming = add(stream, "folder", "output", names=STREAMS)
    querying = add(query, "data", names=all_queries())

    for reading in (analysing, regressing):
        reading.add_argument("--sep", default=",", help="the field separator")
        reading.add_argument(
            "--by-header", action="store_true", help="find columns by their names"
        )
    for fitting in (regressing, training):
        fitting.add_argument("--penalty", type=float, default=DEFAULT_NET.penalty)
        fitting.add_argument("--l1-share", type=float, default=DEFAULT_NET.l1_share)
    regressing.add_argument(
        "--max-iterations", type=int, default=DEFAULT_SETTINGS.max_iterations
    )
    regressing.add_argument(
        "--train-share", type=float, default=DEFAULT_SETTINGS.train_share
    )
    regressing.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
    regressing.add_argument("--features", choices=FEATURE_SETS, default="normalised")
    regressing.add_argument(
        "--spark-ml", action="store_true", help="use Spark ML's optimiser"
    )
    streaming.add_argument("--model", help="the folder of a saved model")
    streaming.add_argument(
        "--records", help="the records that set the alert thresholds"
    )
    streaming.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    streaming.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
    )
    querying.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _show_tables(store: Store, names: Iterable[str]) -> None:
    for name in names:
        _show(name, store.read_latest(name))


def _show(title: str, table: DataFrame) -> None:
    print(title)
    table.show(SHOW_MAX_ROWS, truncate=SHOW_TRUNCATE_WIDTH)
