"""Command-line interface for listing jobs, running a job and running the streaming service."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from gridflow import plans
from gridflow.operators.cycles import PURGE_GRACE_PERIOD
from gridflow.operators.fleet import Fleet
from gridflow.operators.readings import DEFAULT_LIMITS, ReadingLimits
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.schemas import CONCENTRATOR_TOPIC, DISTRIBUTOR_TOPIC, GRID_TOPICS
from gridflow.session import build_session
from gridflow.sources.broker import (
    publish_to_kafka,
    subscribe_to_kafka,
    subscribe_to_log,
)
from gridflow.sources.tables import Warehouse
from gridflow.stores.raw import read_outbox
from gridflow.stores.upkeep import compact_cycles, expired_folders
from gridflow.streaming.ingestion import (
    DEFAULT_INTERVAL,
    MeterReports,
    start_weather_and_news_ingestion,
)
from gridflow.streaming.landing import CycleCloser
from gridflow.streaming.runner import supervise_queries


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``gridflow.plans`` modules, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if not module.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    lines = (
        f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    print("\n".join(lines))


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    settings = dict(options.settings)
    if options.output:
        settings["output"] = options.output
    _, _, *supported_settings = inspect.signature(job).parameters
    if unknown_settings := sorted(settings.keys() - supported_settings):
        raise SystemExit(
            f"{options.job} does not take {unknown_settings}; its settings are {supported_settings}"
        )
    result_df = job(build_session(options.master), options.data, **settings)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(options.rows, truncate=60)


def _serve(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    interval = None if options.once else options.interval
    if options.kafka:
        spark = warehouse.spark
        subscribe = partial(
            subscribe_to_kafka, spark, options.kafka, names=options.topics
        )
    else:
        subscribe = partial(subscribe_to_log, warehouse, options.log)
    fleet = Fleet(options.districts, options.meters, options.concentrators)
    report_config = MeterReports(
        fleet, limits=options.limits, fault_share=options.fault_share
    )
    cycle_closer = CycleCloser(warehouse, report_config, options.purge, options.grace)
    supervise_queries(
        cycle_closer.start(subscribe(GRID_TOPICS), interval),
        *start_weather_and_news_ingestion(subscribe, warehouse, interval),
    )


def _send(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    for topic in (DISTRIBUTOR_TOPIC, CONCENTRATOR_TOPIC):
        publish_to_kafka(read_outbox(warehouse, topic), options.kafka)


def _compact(options: argparse.Namespace) -> None:
    first_cycle, last_cycle = options.cycles
    compact_cycles(_warehouse(options), range(first_cycle, last_cycle + 1))


def _expired(options: argparse.Namespace) -> None:
    for folder in expired_folders(_warehouse(options)):
        print(folder)


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.output)


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, _limits(value) if name == "limits" else json.loads(value)


def _limits(text: str) -> ReadingLimits:
    return ReadingLimits(**json.loads(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridflow", description="Smart-meter analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list, "list the jobs")

    run = add_command("run", _run, "run one job")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder of input tables, or a warehouse"
    )
    run.add_argument("--output", help="warehouse folder, for a job that stores tables")
    run.add_argument(
        "--result", help="new folder to write the result to, instead of showing it"
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run.add_argument(
        "--set",
        dest="settings",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
    )

    serve = add_command(
        "serve", _serve, "ingest live messages until stopped or until a flow fails"
    )
    source_group = serve.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--log", metavar="FOLDER", help="folder that receives Parquet messages"
    )
    serve.add_argument(
        "--topics",
        type=json.loads,
        metavar="JSON",
        help="Kafka's own names for the topics",
    )
    serve.add_argument("--output", required=True, help="warehouse folder")
    serve.add_argument(
        "--districts", type=int, required=True, help="expected districts"
    )
    serve.add_argument("--meters", type=int, required=True, help="expected meters")
    serve.add_argument(
        "--concentrators", type=int, help="expected; by default one per district"
    )
    serve.add_argument(
        "--limits",
        type=_limits,
        default=DEFAULT_LIMITS,
        metavar="JSON",
        help="plausible readings",
    )
    serve.add_argument(
        "--fault-share",
        type=float,
        default=FAULT_SHARE_THRESHOLD,
        help="share of faults that is a risk",
    )
    serve.add_argument(
        "--interval", type=_seconds, default=DEFAULT_INTERVAL, metavar="SECONDS"
    )
    serve.add_argument(
        "--once", action="store_true", help="stop when no message is left to read"
    )
    serve.add_argument("--purge", action=argparse.BooleanOptionalAction, default=True)
    serve.add_argument(
        "--grace", type=_seconds, default=PURGE_GRACE_PERIOD, metavar="SECONDS"
    )

    send = add_command(
        "send", _send, "send the rollup messages last written to the outbox to Kafka"
    )
    send.add_argument("--output", required=True, help="warehouse folder")
    send.add_argument("--kafka", required=True, metavar="SERVERS")

    compact = add_command(
        "compact", _compact, "drop replaced rows, while the service is stopped"
    )
    compact.add_argument("--output", required=True, help="warehouse folder")
    compact.add_argument(
        "--cycles", required=True, type=int, nargs=2, metavar=("FIRST", "LAST")
    )

    expired = add_command(
        "expired", _expired, "list obsolete folders that are still on the storage"
    )
    expired.add_argument("--output", required=True, help="warehouse folder")
    return parser
