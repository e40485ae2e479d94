"""The `tallyhouse` command: build a mart, report on it, query it, or run any job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import JOB_REGISTRY, get_docstring_summary
from tallyhouse.operators.quality import run_checks, suite_passed
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart import layers
from tallyhouse.plans.mart.build import REFUSED_FILES, build_mart, open_mart
from tallyhouse.plans.mart.checks import FACT_CHECKS
from tallyhouse.plans.mart.export import export_reports
from tallyhouse.session import get_session
from tallyhouse.sources.provenance import InputChanged
from tallyhouse.sources.report_files import export_csv
from tallyhouse.sources.storage import refresh_table
from tallyhouse.streaming.ingest import start_loading_files
from tallyhouse.streaming.inputs import watch_landing_folder

SUCCESS, CHECKS_FAILED = 0, 3
_JOB_OPTIONS = ("out_dir", "cutoff", "batches", "delivery_ids")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 3 if the data failed a quality check."""
    args = _build_parser().parse_args(argv)
    try:
        return args.command(args) or SUCCESS
    except (
        FileNotFoundError,
        FileExistsError,
        InputChanged,
        AnalysisException,
    ) as mistake:
        raise SystemExit(f"tallyhouse: {mistake}") from mistake


def _build(args: argparse.Namespace) -> int:
    """Load the CSV exports of a folder, store every layer and check the fact."""
    spark = _get_session_from_args(args)
    report = build_mart(spark, args.csv_dir, args.mart_dir, args.strict, args.trusted)
    if refused := spark.table(REFUSED_FILES).count():
        print(f"Files refused: {refused}. The table {REFUSED_FILES} says why.")
    return _show_check_report(report)


def _check(args: argparse.Namespace) -> int:
    """Run the quality checks on the fact of a built mart."""
    fact = open_mart(_get_session_from_args(args), args.mart_dir)[layers.FACT]
    return _show_check_report(materialize(run_checks(fact, FACT_CHECKS)))


def _report(args: argparse.Namespace) -> None:
    """Write the three standard reports of a built mart as CSV."""
    export_reports(
        open_mart(_get_session_from_args(args), args.mart_dir)[layers.STAGED],
        args.out_dir,
    )


def _sql(args: argparse.Namespace) -> None:
    """Query the layers of a built mart with Spark SQL."""
    spark = _get_session_from_args(args)
    open_mart(spark, args.mart_dir)
    _output_result(spark.sql(args.statement), args)


def _watch(args: argparse.Namespace) -> None:
    """Append the records of each new export in a landing folder to a staged table."""
    files = watch_landing_folder(_get_session_from_args(args), args.csv_dir)
    start_loading_files(files, args.out_dir, args.every).awaitTermination()


def _run(args: argparse.Namespace) -> None:
    """Run a job on the tables of a data folder."""
    job = JOB_REGISTRY[args.job]
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no --{name.replace('_', '-')}")
    _output_result(job(_get_session_from_args(args), args.data_dir, **options), args)


def _jobs(_args: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in JOB_REGISTRY.items():
        print(f"{name:32}{get_docstring_summary(job)}")


def _get_session_from_args(args: argparse.Namespace) -> SparkSession:
    return get_session(args.master, dict(args.conf))


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _show_check_report(report: DataFrame) -> int:
    report.orderBy("passed", "check_name", "column_name").show(
        len(FACT_CHECKS), truncate=False
    )
    return SUCCESS if suite_passed(report) else CHECKS_FAILED


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        export_csv(result, args.csv)
    elif args.parquet:
        refresh_table(result, args.parquet)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Sales and subscription analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"),
            help=get_docstring_summary(run),
            description=get_docstring_summary(run),
        )
        subparser.set_defaults(command=run)
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    build = command(_build, "csv_dir", "mart_dir")
    build.add_argument(
        "--strict", action="store_true", help="fail on a malformed number or date"
    )
    build.add_argument(
        "--trusted",
        action="store_true",
        help="skip validation, and fail on the first misfit",
    )
    command(_check, "mart_dir")
    command(_report, "mart_dir", "out_dir")
    _add_output_options(command(_sql, "mart_dir", "statement"))
    watch = command(_watch, "csv_dir", "out_dir")
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look again after, say, '5 minutes'",
    )

    run = command(_run)
    run.add_argument(
        "job", choices=JOB_REGISTRY, metavar="job", help="see 'tallyhouse jobs'"
    )
    run.add_argument("data_dir")
    run.add_argument("--out-dir", help="where the job keeps its own tables")
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="the first day that a model predicts"
    )
    run.add_argument(
        "--batches", type=int, help="in how many batches to replay the deliveries"
    )
    run.add_argument(
        "--delivery-ids",
        type=int,
        nargs="+",
        metavar="ID",
        help="the deliveries to withdraw",
    )
    _add_output_options(run)
    command(_jobs)
    return parser


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    destination = parser.add_mutually_exclusive_group()
    destination.add_argument(
        "--csv", metavar="FOLDER", help="write the whole result as CSV"
    )
    destination.add_argument(
        "--parquet", metavar="FOLDER", help="write the whole result as Parquet"
    )
    destination.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="print so many rows (default: 50)",
    )
