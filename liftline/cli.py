"""The command line: ``python -m liftline <command>``, or ``liftline/__main__.py`` through spark-submit."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from liftline.experiment import Experiment
from liftline.plans import direct_etl, end_to_end, recommendation, warehouse
from liftline.plans.incremental_results import IncrementalResults
from liftline.queries.catalogue import get_all_queries
from liftline.session import get_session
from liftline.sources import daily_tables
from liftline.sources.catalog import Database
from liftline.sources.connectors import Endpoint
from liftline.streaming.base_ingest import BaseIngest
from liftline.streaming.click_attribution import ClickAttribution
from liftline.streaming.feedback_trend import FeedbackTrend
from liftline.streaming.hourly_activity import HourlyActivity
from liftline.streaming.significance_monitor import SignificanceMonitor
from liftline.streaming.staged_load import StagedLoad
from liftline.streaming.visitor_state import VisitorResults
from liftline.streaming.visits import Visits

LIVE_JOBS = {
    "base": BaseIngest,
    "hours": HourlyActivity,
    "visitors": VisitorResults,
    "clicks": ClickAttribution,
    "visits": Visits,
    "significance": SignificanceMonitor,
    "feedback": FeedbackTrend,
    "stage": StagedLoad,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, by default the process's arguments, and print its first result rows."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("liftline").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    result = arguments.run(spark or get_session(), arguments)
    if result is not None:
        result.show(arguments.show, truncate=60)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    query = get_all_queries()[arguments.name]
    accepted = inspect.signature(query).parameters
    if arguments.tables and "tables_dir" not in accepted:
        raise SystemExit(f"{arguments.name} does not take --tables")
    options = {"experiment": _experiment(arguments), "tables_dir": arguments.tables}
    result = query(
        spark,
        arguments.data,
        **{name: value for name, value in options.items() if name in accepted},
    )
    if not arguments.output:
        return result
    result.write.parquet(arguments.output)
    return spark.read.parquet(arguments.output)


def _analyse(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the whole analysis, from raw events and feedback to the verdict."""
    return end_to_end.analyse_experiment(
        spark,
        arguments.events,
        arguments.feedback,
        arguments.output,
        _experiment(arguments),
    )


def _recommend(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Recommend a design from raw events and a file or folder of JSON lines."""
    inputs = arguments.events, arguments.feedback, arguments.tag_catalog
    return recommendation.recommend_design(
        spark, *inputs, arguments.output, _experiment(arguments)
    )


def _land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store an export of nested events as daily tables. It must hold all rows of the days it replaces."""
    events = spark.read.parquet(arguments.events)
    if not arguments.allow_fewer_rows:
        shrinking = ", ".join(
            daily_tables.find_days_with_row_loss(
                events, arguments.output, arguments.days
            )
        )
        if shrinking:
            raise SystemExit(
                f"the export has fewer rows than are stored for {shrinking}; see --allow-fewer-rows"
            )
    daily_tables.land_days(events, arguments.output, arguments.days, arguments.by_day)


def _warehouse(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Build the warehouse database from staged CSV and JSON files."""
    database = Database(spark, arguments.database, arguments.location)
    return warehouse.build_warehouse(
        database, arguments.csv_stage, arguments.json_stage, _experiment(arguments)
    )


def _daily(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Overwrite the per-day results of some days, and the feedback table."""
    direct_etl.run_daily(
        spark,
        _load_stores(arguments.stores),
        arguments.days,
        _experiment(arguments),
        arguments.preview,
    )


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Overwrite the whole experiment's results and feedback tables through connectors."""
    direct_etl.sync_stores(
        spark, _load_stores(arguments.stores), _experiment(arguments), arguments.preview
    )


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the events that landed since the last run into the results table."""
    events = daily_tables.read_all_days(spark, arguments.events)
    IncrementalResults(spark, arguments.output, _experiment(arguments)).merge(events)


def _live(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a streaming job until it has caught up, or for good if given an interval."""
    job = LIVE_JOBS[arguments.job](spark, arguments.output, _experiment(arguments))
    job.start(
        arguments.landing, arguments.interval, arguments.files_per_batch
    ).awaitTermination()
    return job.result()


def _experiment(arguments: argparse.Namespace) -> Experiment:
    return Experiment(
        **{
            field.name: getattr(arguments, field.name)
            for field in dataclasses.fields(Experiment)
        }
    )


def _load_stores(path: str) -> direct_etl.Stores:
    """The four endpoints in a JSON file, each a ``format`` with its ``options``."""
    endpoints = json.loads(Path(path).read_text(encoding="utf-8"))
    for endpoint in endpoints.values():
        endpoint["options"] = {
            name: _expand_env_vars(str(value))
            for name, value in endpoint.get("options", {}).items()
        }
    return direct_etl.Stores(
        **{role: Endpoint(**endpoint) for role, endpoint in endpoints.items()}
    )


def _expand_env_vars(option: str) -> str:
    """Fill in each ``${NAME}`` from the environment, which keeps credentials out of the file."""
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match.group(1)], option)
    except KeyError as missing:
        raise SystemExit(f"the environment variable {missing} is not set") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="liftline", description="Analysis of A/B tests on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable, *required: str, with_experiment: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in required:
            sub.add_argument(name, required=True)
        sub.add_argument("--show", type=int, default=20, help="result rows to print")
        for field in dataclasses.fields(Experiment) if with_experiment else ():
            option = "--" + field.name.replace("_", "-")
            sub.add_argument(
                option,
                type=type(field.default),
                default=field.default,
                help="default: %(default)s",
            )
        return sub

    query = command(_query, "--data")
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    query.add_argument(
        "--tables", help="the folder for the tables that the query keeps"
    )
    command(_analyse, "--events", "--feedback", "--output")
    command(_recommend, "--events", "--feedback", "--tag-catalog", "--output")
    land = command(_land, "--events", "--output", with_experiment=False)
    land.add_argument(
        "--allow-fewer-rows",
        action="store_true",
        help="let a day shrink when it is replaced",
    )
    land.add_argument(
        "--by-day",
        action="store_true",
        help="each file holds one day, so no shuffle is needed",
    )
    command(_warehouse, "--csv-stage", "--json-stage", "--database", "--location")
    daily = command(_daily, "--stores")
    sync = command(_sync, "--stores")
    for sub in (land, daily):
        sub.add_argument("--days", nargs="+", metavar="YYYYMMDD", help="default: all")
    for sub in (daily, sync):
        sub.add_argument(
            "--preview", action="store_true", help="print five rows of each table"
        )
    command(_merge, "--events", "--output")
    live = command(_live, "--landing", "--output")
    live.add_argument("job", choices=LIVE_JOBS)
    live.add_argument("--interval", help="such as '5 minutes'")
    live.add_argument("--files-per-batch", type=int)
    return parser
