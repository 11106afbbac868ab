"""Command-line interface. See ``python -m eventpulse --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from eventpulse.functions.clock import as_utc
from eventpulse.jobs import JOBS, STREAMS, JOBS_BY_CATEGORY
from eventpulse.plans.dashboard.refresh import refresh_dashboard
from eventpulse.plans.maintenance.publish import publish_events
from eventpulse.session import build_session, scratch_scope
from eventpulse.settings import Settings
from eventpulse.sources.recorded import Days
from eventpulse.streaming.progress import ProgressLog
from eventpulse.streaming.runner import StreamFailed, StreamRunner

log = logging.getLogger("eventpulse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if a stream failed, 2 for a usage error."""
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.command(
            args, Settings.load(args.settings) if args.settings else Settings()
        )
    except StreamFailed as exc:
        log.error("%s\n%s", exc, exc.__cause__)
        return 1
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        log.error("%s", exc)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventpulse", description="Monitor a web shop on Spark."
    )
    parser.add_argument("--settings", metavar="FILE", help="the deployment's TOML file")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=_get_doc_summary(command), description=_get_doc_summary(command)
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "names", nargs="*", metavar="STREAM", help="default: monitor"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when the topics are used up"
    )

    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument(
        "--now", type=_moment, help="ISO-8601, UTC by default; else the clock"
    )
    dashboard_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep refreshing"
    )

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the stored events"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", metavar="JOB")
    run_parser.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="the job's parameters"
    )
    source_group = run_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data", metavar="FOLDER", help="default: the warehouse's tables"
    )
    source_group.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="report on these days of the warehouse only",
    )
    run_parser.add_argument(
        "--into", metavar="NAMESPACE", help="write tables to another namespace"
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="save the result as Parquet, not print it"
    )
    return parser


def _list(_args: argparse.Namespace, _settings: Settings) -> None:
    """List the streams and jobs."""
    categories = {"Continuous streams": STREAMS}
    categories |= {
        title: {job.__name__: job for job in jobs}
        for title, jobs in JOBS_BY_CATEGORY.items()
    }
    for title, jobs_by_name in categories.items():
        print(f"{title}:")
        for name, function in jobs_by_name.items():
            print(f"  {name:28}{_get_doc_summary(function)}")


def _stream(args: argparse.Namespace, settings: Settings) -> None:
    """Run streams concurrently until one of them terminates."""
    streams = [
        _get_by_name(STREAMS, name, "stream") for name in args.names or ["monitor"]
    ]
    spark = _get_spark_session(settings)
    broker = settings.open_broker(spark)
    warehouse = settings.open_warehouse(spark)
    runner = StreamRunner(
        broker,
        warehouse,
        interval=None if args.once else settings.interval,
        state_partitions=settings.state_partitions,
        progress=ProgressLog(warehouse),
    )
    runner.run(*streams)


def _dashboard(args: argparse.Namespace, settings: Settings) -> None:
    """Print the dashboard tiles and panels."""
    warehouse = settings.open_warehouse(_get_spark_session(settings))
    while True:
        for title, df in refresh_dashboard(warehouse, args.now).screen().items():
            print(title)
            df.show(100, truncate=120)
        if args.every is None:
            return
        time.sleep(args.every)


def _publish(args: argparse.Namespace, settings: Settings) -> None:
    """Publish stored events to the topics."""
    spark = _get_spark_session(settings)
    publish_events(spark, args.data, settings.open_broker(spark))


def _run(args: argparse.Namespace, settings: Settings) -> None:
    """Run one job."""
    job = _get_by_name(JOBS, args.job, "job")
    job_kwargs = _parse_job_arguments(job, args.parameters)
    job_params = inspect.signature(job).parameters
    if args.days and "warehouse" in job_params:
        raise ValueError(
            f"{args.job} writes tables, which a part of the history could spoil."
        )
    if not args.data:
        _require_explicit_timestamps(job_params, job_kwargs)
    spark = _get_spark_session(settings)
    if "warehouse" in job_params and (settings.warehouse or args.into):
        job_kwargs["warehouse"] = settings.open_warehouse(spark, args.into)
    data = args.data or settings.open_warehouse(spark)
    with scratch_scope():
        result_df = job(
            spark, Days(data, *args.days) if args.days else data, **job_kwargs
        )
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(40, truncate=120)


def _require_explicit_timestamps(
    job_params: Mapping[str, inspect.Parameter], job_kwargs: dict
) -> None:
    """Default ``now`` to the current time and require overrides for other datetime defaults.

    Some jobs default to dates in the sample week, which must not be used on a live warehouse.
    """
    if "now" in job_params:
        job_kwargs.setdefault("now", datetime.now(UTC))
    for name, parameter in job_params.items():
        if isinstance(parameter.default, datetime) and name not in job_kwargs:
            raise ValueError(f"Give {name}=TIME to run this job on the warehouse.")


def _parse_job_arguments(job: Callable, raw_args: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` pairs using the job's type hints."""
    parsers_by_type = {
        datetime: _moment,
        date: date.fromisoformat,
        int: int,
        float: float,
        str: str,
    }
    parsers_by_name = {
        name: parsers_by_type[param_type]
        for name, hint in typing.get_type_hints(job).items()
        for param_type in typing.get_args(hint) or [hint]
        if param_type in parsers_by_type and name != "data"
    }
    pairs = (arg.partition("=") for arg in raw_args)
    return {
        name: _get_by_name(parsers_by_name, name, "parameter")(text)
        for name, _, text in pairs
    }


def _get_by_name(registry: dict, name: str, kind: str):
    if name not in registry:
        raise ValueError(
            f"Unknown {kind} {name!r}. Known: {', '.join(sorted(registry)) or 'none'}"
        )
    return registry[name]


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _get_spark_session(settings: Settings) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings.spark_conf())


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
