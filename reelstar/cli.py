"""The command line: build, refresh and query a warehouse, or run any single job."""

import argparse
import importlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelstar.plans.build import (
    STAR_TABLES,
    build_warehouse,
    describe_tables,
    write_missing_sources,
)
from reelstar.plans.refresh import refresh_from_folder
from reelstar.plans.staging import BUILD_STAGING, stage_csv
from reelstar.reports.dashboard import dashboard
from reelstar.schemas import SOURCE_TABLES
from reelstar.session import get_session
from reelstar.sources.namespace import Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then print the first rows or write the full result as Parquet."""
    args = _build_parser().parse_args(argv)
    result_df = args.command(get_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load eight CSV exports and publish the star."""
    star = build_warehouse(
        spark, args.source_dir, args.target, args.build_id, args.skip_bad_rows
    )
    return describe_tables(star, STAR_TABLES)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge landed CSV files into the stored sources and publish the star again."""
    namespace = Namespace(spark, args.target)
    if not set(SOURCE_TABLES) <= set(namespace.snapshot().names()):
        if not args.exports:
            raise SystemExit(
                "the first refresh needs --exports, as a build keeps no source tables"
            )
        with namespace.transaction() as txn:
            stage_csv(txn, args.exports, args.skip_bad_rows)
            write_missing_sources(txn, BUILD_STAGING.tables(txn))
            BUILD_STAGING.drop(txn)
    refresh_from_folder(namespace, args.landing_dir)
    return describe_tables(namespace.snapshot(), STAR_TABLES)


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer the five dashboard reports from the published star."""
    return dashboard(Namespace(spark, args.target).snapshot()).orderBy(
        "report", "position"
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the published tables."""
    Namespace(spark, args.target).snapshot().create_views()
    return spark.sql(args.statement)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job on a folder of Parquet tables."""
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"reelstar.{module_name}"), function_name)
    return job(spark, args.data_dir, **({"target": args.target} if args.target else {}))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, **positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="otherwise print this many rows"
        )
        subparser.set_defaults(command=handler)
        return subparser

    target_help = "folder of the warehouse"
    build = add_command(
        "build", _build, source_dir="folder with <table>.csv", target=target_help
    )
    build.add_argument(
        "--build-id", help="repeat the id of a stopped build to resume it"
    )
    refresh = add_command(
        "refresh", _refresh, landing_dir="folder with <table>/*.csv", target=target_help
    )
    refresh.add_argument(
        "--exports", help="the CSV exports that the first refresh starts from"
    )
    for load_parser in (build, refresh):
        load_parser.add_argument(
            "--skip-bad-rows", action="store_true", help="set bad lines aside"
        )
    add_command("dashboard", _run_dashboard, target=target_help)
    add_command(
        "sql", _run_sql, target=target_help, statement="a query on the tables, by name"
    )
    run = add_command(
        "run",
        _run_job,
        job="such as reports.users.rating_sessions",
        data_dir="Parquet tables",
    )
    run.add_argument("--target", help=f"{target_help}, for jobs that store tables")
    return parser
