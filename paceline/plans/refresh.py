"""Jobs that update the stored log from the responses of one refresh run."""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paceline.functions.bodies import ID_AND_START
from paceline.operators import calories, fetch_history, snapshots
from paceline.operators.csv_records import read_records
from paceline.operators.fetches import RunFetches, read_run
from paceline.operators.gear import assign_gear, stored_timeline
from paceline.rules import DEFAULT_RULES, Rules
from paceline.session import run_concurrently
from paceline.sources.csv_logs import LOG_INDEX, LOGS, read_log_files, write_log_files
from paceline.sources.filesystem import Location, hash_file_listing
from paceline.sources.scratch import materialize
from paceline.sources.store import Version, has_data, publish, get_latest_version
from paceline.sources.tables import (
    ACTIVITIES,
    DETAIL_RESPONSES,
    GEAR_NAMES,
    GEAR_PERIODS,
    LANDED_FETCHES,
    PAGE_RESPONSES,
)

ACCEPTED_TABLE = "accepted_fetches"
REJECTED_TABLE = "rejected_fetches"
BACKLOG_TABLE = "calorie_backlog"
RUNS = "runs"


@dataclass(frozen=True)
class Run:
    """Input locations for one refresh run: its responses and the gear lookup tables."""

    pages: str
    details: str
    gear_names: str | None = None
    gear_periods: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> Run:
        """Create a run whose four input tables are all in ``data_dir``."""
        tables = (PAGE_RESPONSES, DETAIL_RESPONSES, GEAR_NAMES, GEAR_PERIODS)
        return cls(*(table.path_in(data_dir) for table in tables))

    def fingerprint(self, spark: SparkSession, rules: Rules) -> str:
        """Hash the rules and the names, sizes and timestamps of the run's files."""
        listing_hash = hash_file_listing(spark, *filter(None, astuple(self)))
        return hashlib.sha256(f"{listing_hash} {rules}".encode()).hexdigest()


def refresh_snapshot(
    spark: SparkSession,
    run: Run,
    previous: str | None,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Publish a new log snapshot, replacing the rows of every athlete with an accepted fetch.

    All other athletes keep their rows, and rejected fetches are listed with their verdict. A
    missing ``previous`` log is treated as empty. ``previous`` may equal ``output``, in which case
    the job is idempotent: a run that has already been applied is skipped.
    """
    fingerprint = run.fingerprint(spark, rules)
    current_version = get_latest_version(spark, output)
    in_place = previous and Location(spark, previous).uri == Location(spark, output).uri
    if in_place and current_version.marks.get("run") == fingerprint:
        return current_version

    log = ACTIVITIES.read_if_present(spark, previous)
    source_id = ACTIVITIES.identity(spark, previous)
    fetches, timeline = _read_run_inputs(spark, run, rules)
    validation_tables = _build_validation_tables(fetches)
    calorie_cache = calories.build_calorie_cache(fetches.of_accepted(log))
    new_rows = _build_fetched_log(spark, run, fetches, timeline, calorie_cache, rules)
    snapshot = fetches.of_others(log).unionByName(new_rows)
    with publish(spark, output) as draft:
        draft.replace_all({ACTIVITIES.name: snapshot, **validation_tables})
        draft.marks |= {
            "run": fingerprint,
            "lineage": _build_lineage_tag(source_id, draft),
        }
    return draft


def is_refresh_of(snapshot: Version, source_id: str) -> bool:
    """Return whether a snapshot derives from log ``source_id``, changing only accepted athletes."""
    return snapshot.marks.get("lineage") == _build_lineage_tag(source_id, snapshot)


def merge_keep_history(
    spark: SparkSession,
    run: Run,
    previous: str | None,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Like :func:`refresh_snapshot`, but upsert by id to retain history beyond the cap."""
    log = ACTIVITIES.read_if_present(spark, previous)
    fetches, timeline = _read_run_inputs(spark, run, rules)
    calorie_cache = calories.build_calorie_cache(fetches.of_accepted(log))
    new_rows = _build_fetched_log(spark, run, fetches, timeline, calorie_cache, rules)
    merged = snapshots.merge_sessions(log, new_rows, rules)
    with publish(spark, output) as draft:
        draft.replace_all(
            {ACTIVITIES.name: merged, **_build_validation_tables(fetches)}
        )
    return draft


def refresh_csv_logs(
    spark: SparkSession,
    run: Run,
    previous: str | None,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Publish a new CSV log for every athlete with an accepted fetch, leaving other logs unchanged.

    The logs in ``output`` take precedence over those in ``previous``, both as the source of known
    calories here and for ``read_log_files(spark, previous, output)`` afterwards.
    """
    locations = [
        path for path in dict.fromkeys([previous, output]) if has_data(spark, path)
    ]
    fetches, timeline = _read_run_inputs(spark, run, rules)
    files = fetches.of_accepted(read_log_files(spark, *locations))
    calorie_cache = calories.build_csv_calorie_cache(read_records(files))
    new_rows = _build_fetched_log(spark, run, fetches, timeline, calorie_cache, rules)
    with publish(spark, output) as draft:
        written_files = write_log_files(
            new_rows, draft.add_folder(LOGS, keep_earlier=True)
        )
        upsert_index = partial(draft.upsert, LOG_INDEX, written_files, ["athlete_id"])
        run_concurrently(
            spark,
            [
                upsert_index,
                partial(draft.replace_all, _build_validation_tables(fetches)),
            ],
        )
    return draft


def publish_calorie_backlog(
    spark: SparkSession, pages: str, log: str, output: str, rules: Rules = DEFAULT_RULES
) -> Version:
    """Publish the sessions whose details should be fetched next."""
    fetches = read_run(PAGE_RESPONSES.read(spark, pages), rules, ID_AND_START)
    calorie_cache = calories.build_calorie_cache(
        fetches.of_accepted(ACTIVITIES.read_if_present(spark, log))
    )
    with publish(spark, output) as draft:
        draft.replace(
            BACKLOG_TABLE,
            calories.calorie_backlog(fetches.sessions, calorie_cache, rules),
        )
    return draft


def publish_run_status(
    spark: SparkSession,
    output: str,
    pages: str | None = None,
    landing: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Publish the status of a batch run and of each hour of landed fetches, plus the rejections."""
    responses = PAGE_RESPONSES.read(spark, pages)
    landed = LANDED_FETCHES.read(spark, landing)
    verdicts = materialize(fetch_history.get_run_verdicts(responses, landed, rules))
    with publish(spark, output) as draft:
        draft.replace_all(
            {
                RUNS: fetch_history.get_run_status(verdicts),
                REJECTED_TABLE: verdicts.filter("verdict <> 'ok'"),
            }
        )
    return draft


def _build_lineage_tag(source_id: str, version: Version) -> str:
    """Build a tag that includes the output folders, so any later rewrite of the log invalidates it."""
    return f"{source_id} became {' '.join(version.folders(ACTIVITIES.name))}"


def _read_run_inputs(
    spark: SparkSession, run: Run, rules: Rules
) -> tuple[RunFetches, DataFrame]:
    """Load the run's fetches and build its gear timeline concurrently."""
    read_fetches = partial(read_run, PAGE_RESPONSES.read(spark, run.pages), rules)
    build_timeline = partial(
        stored_timeline, GEAR_PERIODS.read(spark, run.gear_periods)
    )
    return tuple(run_concurrently(spark, [read_fetches, build_timeline]))


def _build_validation_tables(fetches: RunFetches) -> dict[str, DataFrame]:
    return {
        ACCEPTED_TABLE: fetches.accepted,
        REJECTED_TABLE: fetches.verdicts.filter("verdict <> 'ok'"),
    }


def _build_fetched_log(
    spark: SparkSession,
    run: Run,
    fetches: RunFetches,
    timeline: DataFrame,
    calorie_cache: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Enrich the accepted fetches' sessions with gear and calories, conformed to the log schema."""
    with_gear = assign_gear(
        fetches.sessions, timeline, GEAR_NAMES.read(spark, run.gear_names), rules
    )
    details = calories.get_latest_details(DETAIL_RESPONSES.read(spark, run.details))
    return ACTIVITIES.conform(
        calories.enrich_calories(with_gear, calorie_cache, details, rules)
    )
