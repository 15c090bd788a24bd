"""Command-line interface to maintain a warehouse, query it, or run a single job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from darkhours.models.fitting import BOOSTING, FEATURE_SETS, FOREST, LOGISTIC
from darkhours.plans import (
    dashboard,
    evaluation,
    events,
    features,
    ingestion,
    medallion,
    risk,
    silver,
    streams,
    training,
    upkeep,
)
from darkhours.session import build_session, configured
from darkhours.settings import Settings
from darkhours.sources.warehouse import Warehouse

JOB_MODULES = (
    ingestion,
    silver,
    features,
    risk,
    training,
    evaluation,
    dashboard,
    events,
    streams,
    upkeep,
)
LEARNERS = {learner.name: learner for learner in (LOGISTIC, FOREST, BOOSTING)}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``JOB_MODULES`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _warehouse(spark: SparkSession) -> Warehouse:
    settings = Settings.from_session(spark)
    if not settings.base_path:
        raise SystemExit("darkhours: this command needs --base-path")
    return Warehouse(spark, settings)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=40)


def setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse folders and print the landing path."""
    warehouse = _warehouse(spark)
    warehouse.create_folders()
    print(
        f"Put outage CSV files into {warehouse.landing}, then run the command refresh."
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest newly landed files and update all six tables."""
    options = {"pathGlobFilter": args.only_files} if args.only_files else {}
    medallion.refresh(_warehouse(spark), **options)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train candidate models on the feature table, register the best one and score with it."""
    candidates = [
        (name, LEARNERS[learner]) for name in FEATURE_SETS for learner in args.learners
    ]
    settings = medallion.retrain(_warehouse(spark), candidates).settings
    print(
        f"Refreshes now use {settings.model_uri} and flag from {settings.alert_threshold}."
    )


def relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Relabel the features using --label-rule, refit the model, and republish the gold tables."""
    medallion.adopt_label_rule(_warehouse(spark))


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove a bad file's readings from silver and gold, and exclude them from future loads."""
    affected_df = medallion.withdraw(_warehouse(spark), args.file)
    print(
        f"{args.file} is withdrawn. County-days that had readings from it: {affected_df.count()}"
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files left by refreshes. Do not run concurrently with a refresh."""
    medallion.compact(_warehouse(spark))


def rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Regenerate the risk table and the rankings with the model given by --model-uri."""
    warehouse = _warehouse(spark)
    settings = warehouse.settings
    if not settings.model_uri:
        raise SystemExit("darkhours: this command needs --model-uri")
    medallion.switch_model(warehouse, settings.model_uri, settings.high_risk_threshold)


def tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the stored tables with their descriptions."""
    for name, table in _warehouse(spark).stored_tables().items():
        print(f"{name:28}{table.card().description}")


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders no longer referenced by any table, for a retention job to delete."""
    for table in _warehouse(spark).stored_tables().values():
        for folder in table.superseded_folders():
            print(folder)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the stored tables."""
    _warehouse(spark).create_views()
    _write_or_show(spark.sql(args.query), args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a single job on a folder of input tables."""
    _write_or_show(discover_jobs()[args.job](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    settings = common.add_argument_group("settings", "See darkhours.Settings.")
    for field in fields(Settings):
        type_name = field.type.removesuffix(" | None").upper()
        settings.add_argument(f"--{field.name.replace('_', '-')}", metavar=type_name)

    parser = argparse.ArgumentParser(prog="darkhours", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    parsers = {}
    write_commands = (setup, refresh, train, rescore, relabel, withdraw, compact)
    for command in (*write_commands, tables, superseded, sql, run):
        parsers[command] = subparsers.add_parser(
            command.__name__,
            parents=[common],
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parsers[command].set_defaults(command=command)

    parsers[refresh].add_argument(
        "--only-files", metavar="GLOB", help="leave other files for later"
    )
    parsers[train].add_argument(
        "--learners", nargs="+", choices=LEARNERS, default=[LOGISTIC.name, FOREST.name]
    )
    parsers[withdraw].add_argument(
        "file", help="its name, as in the column source_file"
    )
    parsers[sql].add_argument("query")
    jobs = discover_jobs()
    parsers[run].add_argument("job", choices=jobs, metavar="job")
    parsers[run].add_argument("data_dir", help="the folder of the input tables")
    parsers[run].epilog = "jobs:" + "".join(
        f"\n  {name}\n    {_get_docstring_summary(jobs[name])}" for name in jobs
    )
    for command in (sql, run):
        parsers[command].add_argument(
            "--output", metavar="FOLDER", help="a new folder for the result"
        )
        parsers[command].add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    conf_overrides = {
        f"outage.{field.name}": value
        for field in fields(Settings)
        if (value := getattr(args, field.name)) is not None
    }
    spark = build_session(args.master)
    with configured(spark, conf_overrides):
        args.command(spark, args)
