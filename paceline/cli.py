"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any, get_type_hints

from pyspark.sql.streaming import StreamingQuery

from paceline.plans import clean, erasure, pages, refresh, report, scheduled, upkeep
from paceline.queries.catalog import QUERIES, publish_query
from paceline.rules import Rules
from paceline.session import build_session
from paceline.sources import store
from paceline.streaming import fetches, responses, sessions
from paceline.streaming.refresh import refresh_stream
from paceline.streaming.runner import Feed

JOBS: dict[str, Callable[..., store.Version | StreamingQuery]] = {
    "refresh": refresh.refresh_snapshot,
    "refresh-csv": refresh.refresh_csv_logs,
    "refresh-and-report": scheduled.refresh_and_report,
    "merge": refresh.merge_keep_history,
    "run-status": refresh.publish_run_status,
    "backlog": refresh.publish_calorie_backlog,
    "clean": clean.clean_snapshot,
    "clean-csv": clean.clean_csv_logs,
    "report": report.yearly_report,
    "report-csv": report.csv_report,
    "career": report.career_report,
    "report-history": report.replay_report_history,
    "pages": pages.publish_pages,
    "export": upkeep.export_snapshot_csv,
    "backfill": upkeep.backfill_from_imports,
    "load-imports": upkeep.load_imports,
    "migrate-csv": upkeep.migrate_csv_logs,
    "salvage-csv": upkeep.salvage_csv_logs,
    "erase": erasure.erase_revoked_athletes,
    "repair": upkeep.repair_snapshot,
    "dedupe": upkeep.dedupe_activities,
    "history": upkeep.publish_activity_versions,
    "summaries": upkeep.publish_daily_summaries,
    "query": publish_query,
    "compact": store.compact,
    "stream-refresh": refresh_stream,
    "stream-audit": fetches.audit_fetches,
    "stream-new-activities": fetches.new_activities,
    "stream-yearly-totals": fetches.yearly_totals,
    "stream-imports": sessions.type_import_rows,
    "stream-weekly-totals": sessions.weekly_totals,
    "stream-streaks": sessions.daily_streaks,
    "stream-records": sessions.all_time_records,
    "stream-rate-limits": responses.rate_limit_windows,
    "stream-details": responses.pair_details,
}
# Maps each refresh job to the parameter that holds the output path for its fetch validation results.
_REFRESH_JOB_OUTPUT_PARAMS = {
    "refresh": "output",
    "refresh-csv": "output",
    "merge": "output",
    "refresh-and-report": "snapshot",
}

_OPTION_HELP = {
    "as_of": "the day that the report treats as today",
    "damaged": "the folder or table of CSV logs to recover records from",
    "data_dir": "a folder that holds the inputs as <table>.parquet",
    "details": "the landed detail responses",
    "fail_on_outage": "if no fetch is sound, publish the verdicts and then exit with status 1",
    "files_per_batch": "the most landed files to take into one batch",
    "gear_names": "the table of gear ids and their names",
    "gear_periods": "the table of which gear athletes used when",
    "imports": "the text records of older exports",
    "interval": "look for new files this often, such as '5 minutes'; else stop once caught up",
    "landing": "the folder in which Parquet files arrive",
    "length": "the length of a window, such as '15 minutes'",
    "log": "the stored log: Parquet files or the output folder of a job",
    "logs": "folders or tables of CSV logs; for each athlete the last one counts",
    "name": f"one of {', '.join(sorted(QUERIES))}",
    "output": "the folder to publish in",
    "pages": "the landed listing pages",
    "previous": "the log to start from; it may be absent, or the output folder itself",
    "progress": "the folder for the stream's offsets and state",
    "report": "the output folder of the report",
    "rules": "settings that differ from the default rules",
    "slide": "the time between the starts of two windows",
    "snapshot": "the output folder of the stored log, which is refreshed in place",
    "start": "the log to begin from on the first run",
}


def _load_rules_file(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Parameters of these types are expanded into one option per field.
_OPTION_GROUP_TYPES = (refresh.Run, Feed)
_OPTION_SETTINGS: dict[Any, dict[str, Any]] = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    int: {"type": int},
    int | None: {"type": int},
    Rules: {"type": _load_rules_file, "metavar": "JSON_FILE"},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its published outputs. Exit with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    spark = build_session(args.master)
    result = job(spark, **_build_kwargs(job, args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    for name in result:
        size = (
            f"{result.read(name).count()} rows" if result.is_parquet(name) else "files"
        )
        print(name, size, *result.folders(name), sep="\t")
    if args.job in _REFRESH_JOB_OUTPUT_PARAMS and args.fail_on_outage:
        latest_version = store.get_latest_version(
            spark, getattr(args, _REFRESH_JOB_OUTPUT_PARAMS[args.job])
        )
        if latest_version.read(refresh.ACCEPTED_TABLE).isEmpty():
            raise SystemExit(
                f"no fetch was sound, so nothing was refreshed; see {refresh.REJECTED_TABLE}"
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="paceline", description="Jobs on athletes' workout logs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job)
        if name in _REFRESH_JOB_OUTPUT_PARAMS:
            subparser.add_argument(
                "--fail-on-outage",
                action="store_true",
                help=_OPTION_HELP["fail_on_outage"],
            )
    return parser


def _get_typed_parameters(
    target: Callable[..., Any],
) -> list[tuple[inspect.Parameter, Any]]:
    type_hints = get_type_hints(target)
    parameters = inspect.signature(target).parameters
    return [
        (parameter, type_hints[name])
        for name, parameter in parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    for parameter, param_type in _get_typed_parameters(target):
        if param_type in _OPTION_GROUP_TYPES:
            _add_options(parser, param_type)
            continue
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=_OPTION_HELP[parameter.name],
            **_OPTION_SETTINGS.get(param_type, {}),
        )


def _build_kwargs(
    target: Callable[..., Any], args: argparse.Namespace
) -> dict[str, Any]:
    return {
        parameter.name: (
            param_type(**_build_kwargs(param_type, args))
            if param_type in _OPTION_GROUP_TYPES
            else getattr(args, parameter.name)
        )
        for parameter, param_type in _get_typed_parameters(target)
    }
