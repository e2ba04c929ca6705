"""Load, validate and report on hiring data with Spark."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from muster import jobs
from muster.plans.loading.delivery import load_delivery
from muster.plans.loading.records import Delivery
from muster.session import build_session
from muster.store.tables import compact, read_all_tables, open_working_store
from muster.store.versions import Store
from muster.streaming import loading, monitoring
from muster.streaming.feeds import follow

FEEDS = {
    "uploads": loading.load_landed_uploads,
    "files": loading.load_landed_csv_files,
    "hires": loading.merge_landed_batches,
    "reports": loading.report_on_landed_batches,
    "validation": monitoring.validate_landed_hires,
    "orphans": monitoring.alert_on_landed_orphans,
    "arrivals": monitoring.count_landed_rows,
}

REFUSED_EXIT_CODE = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("muster").setLevel(logging.INFO)
    command = options.pop("command")
    return command(build_session(), **options) or 0


def _run_load(
    spark: SparkSession, store: str, max_records: int | None, **paths: str
) -> int:
    """Load three headerless CSV files into a store; exit with code 3 if any is rejected."""
    result = load_delivery(Store(spark, store), Delivery(**paths), max_records)
    result.account.show(truncate=False)
    return REFUSED_EXIT_CODE if result.refusal else 0


def _run_follow(
    spark: SparkSession, feed: str, landing: str, store: str, every: float | None
) -> None:
    """Ingest new files from a landing directory, once or on a polling interval."""
    process_available = partial(
        FEEDS[feed], open_working_store(spark, store, store), landing
    )
    if every is None:
        process_available()
    else:
        follow(process_available, every)


def _run_sql(spark: SparkSession, store: str, query: str, **destination) -> None:
    """Run a Spark SQL query against a snapshot of a store's tables."""
    for name, df in read_all_tables(Store(spark, store).snapshot()).items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(query), **destination)


def _run_folders(spark: SparkSession, store: str) -> None:
    """Print the data directories of each table in a store's current snapshot."""
    for name, table in Store(spark, store).snapshot().tables.items():
        for folder in table.folders:
            print(name, folder.path, sep="\t")


def _run_compact(spark: SparkSession, store: str) -> None:
    """Compact a store's small writes into fewer directories."""
    with Store(spark, store).transaction() as transaction:
        compact(transaction)


def _run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    output: str | None,
    show: int,
    **options,
) -> None:
    """Run a job and either print the first rows or write the full result."""
    _write_or_show(job(spark, **options), output, show)


def _write_or_show(df: DataFrame, output: str | None, show: int) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(show, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="muster", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    load_parser = _add_command(subparsers.add_parser, "load", _run_load)
    load_parser.add_argument("store")
    for name in Delivery._fields:
        load_parser.add_argument(f"--{name}", required=True, metavar="CSV")
    load_parser.add_argument(
        "--max-records", type=int, help="refuse files with more records"
    )

    follow_parser = _add_command(subparsers.add_parser, "follow", _run_follow)
    follow_parser.add_argument("feed", choices=FEEDS)
    follow_parser.add_argument("landing")
    follow_parser.add_argument("store")
    follow_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep polling"
    )

    sql_parser = _add_command(subparsers.add_parser, "sql", _run_sql)
    sql_parser.add_argument("store")
    sql_parser.add_argument("query")
    _add_result_options(sql_parser)

    _add_command(subparsers.add_parser, "folders", _run_folders).add_argument("store")
    _add_command(subparsers.add_parser, "compact", _run_compact).add_argument("store")

    run_parser = _add_command(subparsers.add_parser, "run", _run_job)
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        _add_job_options(_add_command(job_subparsers.add_parser, name, job), job)
    return parser


def _add_command(
    add_parser: Callable[..., ArgumentParser], name: str, handler: Callable
) -> ArgumentParser:
    docstring = inspect.getdoc(handler)
    parser = add_parser(name, help=docstring.splitlines()[0], description=docstring)
    parser.set_defaults(command=handler)
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    """Expose each optional job parameter as a CLI option of the same name."""
    parser.set_defaults(command=partial(_run_job, job))
    parser.add_argument("source", help="the folder with the job's inputs, or a store")
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argument_kwargs(parameter.annotation),
            )
    _add_result_options(parser)


def _get_argument_kwargs(annotation: type) -> dict[str, object]:
    """Return ``add_argument`` kwargs for a bool, sequence, scalar or optional annotation."""
    if annotation is bool:
        return {"action": BooleanOptionalAction}
    nargs = "+" if get_origin(annotation) is Sequence else None
    return {"type": next(iter(get_args(annotation)), annotation), "nargs": nargs}


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
