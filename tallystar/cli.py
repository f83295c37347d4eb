"""The command line: load exports, keep tables up to date as files land, or run any job on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallystar.jobs import JOBS, JOBS_BY_TOPIC
from tallystar.operators.frames import require_columns
from tallystar.plans.loading.database_load import (
    create_dimensions,
    load_exports_into_database,
)
from tallystar.plans.loading.exports import load_exports, compute_table_stats
from tallystar.plans.models.ridge import LinearModel
from tallystar.runtime import build_session
from tallystar.sources.database import Database
from tallystar.sources.exports import EXPORT_PREFIX
from tallystar.sources.landing import read_inbox_stream
from tallystar.sources.rate_service import get_latest_quotes, read_rate_snapshots
from tallystar.sources.seed_script import read_seed_script
from tallystar.sources.tables import OPTION_COLUMNS, RATE_COLUMNS, Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import open_catalog
from tallystar.star.cleaning import Rates
from tallystar.star.dimensions import has_dimensions, options_from_lists
from tallystar.star.storage import create_views
from tallystar.streaming.bridges import append_unseen_links
from tallystar.streaming.current_state import track_latest, track_option_pay
from tallystar.streaming.estimates import estimate_missing_pay
from tallystar.streaming.intake import take_in_exports, ingest_exports_to_database
from tallystar.streaming.monitors import track_funnel, watch_new_items

STREAMS = ("bridges", "latest", "option-pay", "funnel", "new-items", "estimates")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    load = subparsers.add_parser("load", help="load CSV exports into the star")
    load.set_defaults(command=_load)
    load.add_argument("path", help="one CSV file, or a landing folder")

    intake = subparsers.add_parser(
        "intake", help="load the exports that have landed since the last intake"
    )
    intake.set_defaults(command=_intake)
    intake.add_argument("path", help="the landing folder")

    follow = subparsers.add_parser(
        "follow",
        help="update a table from the responses that have landed since its last run",
    )
    follow.set_defaults(command=_follow)
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "path", help="a folder in which Parquet files of responses land"
    )
    follow.add_argument("warehouse", help="a folder for Parquet tables")

    for subparser in (load, intake):
        _add_target_arguments(subparser)
    for subparser in (load, intake, follow):
        _add_lookup_arguments(subparser)

    run = subparsers.add_parser(
        "run", help="run one job on a folder of tables or on a warehouse"
    )
    run.set_defaults(command=_run)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the command 'jobs'"
    )
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument("--output", help="where the job stores its tables, if it has any")

    sql = subparsers.add_parser(
        "sql", help="query the tables of a warehouse with Spark SQL"
    )
    sql.set_defaults(command=_sql)
    sql.add_argument("warehouse", help="a folder of Parquet tables")
    sql.add_argument(
        "query", help="for example 'SHOW VIEWS' or 'SELECT * FROM QuarantinedLine'"
    )

    for subparser in (run, sql):
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; otherwise its top is shown",
        )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_target_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "warehouse", help="a folder for Parquet tables, or a jdbc: address"
    )
    parser.add_argument(
        "--prefix",
        default=EXPORT_PREFIX,
        help="where in the landing folder exports lie (default: %(default)s)",
    )
    parquet = parser.add_argument_group("with a folder")
    parquet.add_argument(
        "--survey-year", type=int, help="the wave to store with the fact rows"
    )
    jdbc = parser.add_argument_group("with a jdbc: address")
    jdbc.add_argument(
        "--connection",
        type=Path,
        help="a file of name=value JDBC properties, such as user and password",
    )
    jdbc.add_argument(
        "--journal",
        help="a folder for the audit of the files, their bad lines and an intake's progress",
    )
    jdbc.add_argument(
        "--header-names",
        action="store_true",
        help="name columns like the CSV headers, as ResponseId",
    )


def _add_lookup_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rates",
        help=f"a Parquet table of {', '.join(RATE_COLUMNS)}, or a .json reply of the rate service",
    )
    parser.add_argument(
        "--options",
        help=f"a Parquet table of {', '.join(OPTION_COLUMNS)}, or a .json object with a list of names per"
        " dimension, or a .sql script that creates and fills the dimension tables"
        " (default: the dimensions that the warehouse holds)",
    )


def _load(arguments: argparse.Namespace) -> None:
    spark = build_session()
    rates = _read_rates(spark, arguments)
    if database := _init_database(spark, arguments):
        journal = Warehouse(spark, arguments.journal)
        load_exports_into_database(
            arguments.path,
            database,
            journal,
            rates,
            arguments.prefix,
            arguments.header_names,
        )
        print(f"Loaded. The audit of the files and any bad lines are in {journal.root}")
    else:
        warehouse = Warehouse(spark, arguments.warehouse)
        options = _read_options(spark, arguments)
        load_exports(
            arguments.path,
            warehouse,
            rates,
            options,
            arguments.prefix,
            arguments.survey_year,
        )
        compute_table_stats(warehouse).orderBy("table_name").show(100, truncate=False)


def _intake(arguments: argparse.Namespace) -> None:
    spark = build_session()
    rates = _read_rates(spark, arguments)
    if database := _init_database(spark, arguments):
        journal = Warehouse(spark, arguments.journal)
        ingest_exports_to_database(
            arguments.path,
            database,
            journal,
            rates,
            arguments.prefix,
            arguments.header_names,
        )
    else:
        warehouse = Warehouse(spark, arguments.warehouse)
        options = _read_options(spark, arguments)
        take_in_exports(
            arguments.path,
            warehouse,
            rates,
            options,
            arguments.prefix,
            arguments.survey_year,
        )


def _follow(arguments: argparse.Namespace) -> None:
    spark = build_session()
    stream = read_inbox_stream(spark, arguments.path)
    warehouse = Warehouse(spark, arguments.warehouse)
    match arguments.stream:
        case "bridges":
            append_unseen_links(
                stream,
                warehouse,
                _read_rates(spark, arguments),
                open_catalog(_read_options(spark, arguments)),
            )
        case "latest":
            track_latest(stream, warehouse, _read_rates(spark, arguments))
        case "option-pay":
            track_option_pay(
                stream,
                warehouse,
                _read_rates(spark, arguments),
                open_catalog(_read_options(spark, arguments)),
            )
        case "funnel":
            track_funnel(stream, warehouse, _read_rates(spark, arguments))
        case "new-items":
            watch_new_items(stream, warehouse, _read_options(spark, arguments))
        case "estimates":
            model = LinearModel.load(warehouse)
            if model is None:
                raise SystemExit(
                    f"no pay model is saved; first run pay_ridge_model with --output {warehouse.root}"
                )
            estimate_missing_pay(
                stream, warehouse, _read_rates(spark, arguments), model
            )


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    if arguments.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{arguments.job} stores no tables; use --result to keep its result"
        )
    job_kwargs = {"output": arguments.output} if arguments.output else {}
    _write_or_show(
        job(build_session(), arguments.data_dir, **job_kwargs), arguments.result
    )


def _sql(arguments: argparse.Namespace) -> None:
    spark = build_session()
    create_views(Warehouse(spark, arguments.warehouse))
    _write_or_show(spark.sql(arguments.query), arguments.result)


def _list_jobs(_: argparse.Namespace) -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}")


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(50, truncate=40)


def _init_database(
    spark: SparkSession, arguments: argparse.Namespace
) -> Database | None:
    """Return the target database, creating missing dimensions from ``--options``, or None for a non-JDBC target."""
    is_database = arguments.warehouse.startswith("jdbc:")
    for flag in (
        ("survey_year",) if is_database else ("connection", "journal", "header_names")
    ):
        if getattr(arguments, flag):
            raise SystemExit(
                f"--{flag.replace('_', '-')} does not apply to this kind of warehouse"
            )
    if not is_database:
        return None
    database = Database(
        spark, arguments.warehouse, _read_connection_properties(arguments.connection)
    )
    if arguments.options:
        create_dimensions(database, _read_options(spark, arguments))
    return database


def _read_rates(spark: SparkSession, arguments: argparse.Namespace) -> Rates:
    """Read the exchange rates. Exit if there are none, since a load would silently reject every respondent."""
    path = arguments.rates
    if not path:
        raise SystemExit("pay cannot be converted without --rates")
    rates_df = (
        get_latest_quotes(read_rate_snapshots(spark, path))
        if path.endswith(".json")
        else spark.read.parquet(path)
    )
    if require_columns(rates_df, RATE_COLUMNS, path).isEmpty():
        raise SystemExit(f"{path} holds no exchange rates")
    return Rates(rates_df)


def _read_options(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    path = arguments.options
    if not path:
        if not has_dimensions(Warehouse(spark, arguments.warehouse)):
            raise SystemExit(
                f"{arguments.warehouse} has no dimensions yet; give --options"
            )
        return Tables(spark, arguments.warehouse).options
    if path.endswith(".sql"):
        return options_from_lists(spark, read_seed_script(spark, path))
    if path.endswith(".json"):
        return options_from_lists(
            spark, json.loads(spark.read.text(path, wholetext=True).first().value)
        )
    return require_columns(spark.read.parquet(path), OPTION_COLUMNS, path)


def _read_connection_properties(path: Path | None) -> dict[str, str]:
    """Read JDBC connection properties from a file, which keeps passwords out of the process list."""
    lines = path.read_text(encoding="utf-8").splitlines() if path else []
    pairs = (
        line.partition("=")
        for line in lines
        if "=" in line and not line.lstrip().startswith("#")
    )
    return {name.strip(): value.strip() for name, _, value in pairs}
