"""Find training partners and the groups they form.

Two athletes share a *meeting* if both logged the same start time, type and name, and they are
partners if they share meetings on at least two dates. Only small meetings are expanded into athlete
pairs. Attendees of mass events are assigned numbered slots (the ``seat`` column) in blocks. Each
pair of blocks, a *tile*, is processed with two bitmaps per athlete: the slots met on at least one
date, and those met on at least two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from paceline.operators.frames import with_columns, aggregate_by, sums
from paceline.operators.graphs import connected_components
from paceline.operators.skew import (
    ROWS_BEFORE,
    Total,
    running,
    add_sliced_running_totals,
    splittable_join,
)
from paceline.sources.scratch import materialize

MAX_SMALL_MEETING_SIZE = 32
ATHLETES_PER_BLOCK = 8192

_MET_ON_MULTIPLE_DATES = "first_day < last_day"
_TILE_KEYS = ["block_a", "block_b"]
# ``partners`` is a partial count to sum per athlete. The edges to ``other`` connect all partners.
_PARTNER_SCHEMA = "athlete_id bigint, other bigint, partners bigint"


def training_groups(
    log: DataFrame,
    max_small_size: int = MAX_SMALL_MEETING_SIZE,
    block_seats: int = ATHLETES_PER_BLOCK,
) -> DataFrame:
    """Return the ``partners`` count and training group of each athlete who has a partner.

    A group is a connected component of the partner graph, and ``group_id`` is its lowest athlete
    id. ``max_small_size`` and ``block_seats`` only tune execution and never affect the result.
    """
    attendance = _build_attendance(log)
    pairs = _build_meeting_pairs(attendance.filter(f"attendees <= {max_small_size}"))
    mass_attendance = attendance.filter(f"attendees > {max_small_size}")
    partner_rows = materialize(
        _get_partners_from_pairs(pairs)
        if mass_attendance.isEmpty()
        else _get_partners_with_mass_events(pairs, mass_attendance, block_seats)
    )
    edges = partner_rows.selectExpr("athlete_id AS a", "other AS b")
    members = connected_components(edges).selectExpr(
        "node AS athlete_id", "component AS group_id"
    )
    group_sizes = aggregate_by(members, ["group_id"], group_size="count(*)")
    partner_counts = aggregate_by(partner_rows, ["athlete_id"], **sums("partners"))
    grouped = splittable_join(members, group_sizes, ["group_id"]).join(
        partner_counts, "athlete_id"
    )
    return grouped.selectExpr("athlete_id", "group_id", "group_size", "partners")


def _build_attendance(log: DataFrame) -> DataFrame:
    """Return one row per athlete and meeting, with the meeting's number of ``attendees``."""
    meeting_columns = ["started_at", "activity_type", "activity_name"]
    keyed = log.dropna(subset=meeting_columns).selectExpr(
        f"struct({', '.join(meeting_columns)}) AS meeting",
        f"xxhash64({', '.join(meeting_columns)}) AS fingerprint",
        "athlete_id",
    )
    # Nearly all sessions are solo. Pre-filtering by hash needs only two integers per row.
    fingerprints = aggregate_by(
        keyed, ["fingerprint"], is_shared="min(athlete_id) < max(athlete_id)"
    )
    candidates = splittable_join(
        keyed, fingerprints.filter("is_shared"), ["fingerprint"], "left_semi"
    )
    aggregates = {"attendees": Total("sum", "1", whole_group=True)}
    deduplicated = materialize(candidates.drop("fingerprint").distinct())
    return running(deduplicated, ["meeting"], ["athlete_id"], aggregates)


def _build_meeting_pairs(small_attendance: DataFrame) -> DataFrame:
    """Return athlete pairs ``a < b`` from small meetings, with the first and last day they met."""
    left, right = (
        small_attendance.selectExpr("meeting", f"athlete_id AS {side}") for side in "ab"
    )
    return aggregate_by(
        left.join(right, "meeting").filter("a < b"),
        ["a", "b"],
        first_day="date(min(meeting.started_at))",
        last_day="date(max(meeting.started_at))",
    )


def _get_partners_from_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = "stack(2, a, b, b, bigint(NULL)) AS (athlete_id, other)"
    return pairs.filter(_MET_ON_MULTIPLE_DATES).selectExpr(
        both_directions, "1L AS partners"
    )


def _get_partners_with_mass_events(
    pairs: DataFrame, mass_attendance: DataFrame, block_seats: int
) -> DataFrame:
    slots = _assign_block_slots(mass_attendance, block_seats)
    block_attendance = materialize(
        aggregate_by(
            mass_attendance.join(slots, "athlete_id"),
            ["meeting", "block"],
            seats="collect_list(seat)",
        )
    )
    left, right = (
        block_attendance.selectExpr(
            "meeting", f"block AS block_{side}", f"seats AS seats_{side}"
        )
        for side in "ab"
    )
    mass_events = left.join(right, "meeting").selectExpr(
        *_TILE_KEYS, "seats_a", "seats_b", "date(meeting.started_at) AS day"
    )

    # A pair can also qualify through one small meeting and one mass event on different dates.
    for side in "ab":
        side_slots = slots.selectExpr(
            f"athlete_id AS {side}", f"block AS block_{side}", f"seat AS seat_{side}"
        )
        pairs = pairs.join(side_slots, side, "left")
    pairs = materialize(
        with_columns(pairs, both_seated="seat_a IS NOT NULL AND seat_b IS NOT NULL")
    )
    pair_events = pairs.filter("both_seated").selectExpr(
        """stack(2,
            block_a, block_b, array(seat_a), array(seat_b),
            block_b, block_a, array(seat_b), array(seat_a))""",
        "explode(array_distinct(array(first_day, last_day)))",
    )
    sorted_events = (
        mass_events.union(pair_events)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "day")
    )
    return sorted_events.mapInArrow(_process_tiles, _PARTNER_SCHEMA).union(
        _get_partners_from_pairs(pairs.filter("NOT both_seated"))
    )


def _assign_block_slots(mass_attendance: DataFrame, block_seats: int) -> DataFrame:
    """Assign slots in order of each athlete's largest event, to minimize the blocks per event."""
    athletes = aggregate_by(
        mass_attendance,
        ["athlete_id"],
        largest="max(struct(attendees, xxhash64(meeting)))",
    )
    ranked = add_sliced_running_totals(
        with_columns(athletes, queue="0"),
        ["queue"],
        ["largest", "athlete_id"],
        {"place": ROWS_BEFORE},
    )
    slot_expr = f"struct(int(place % {block_seats}) AS number, athlete_id) AS seat"
    return materialize(
        ranked.selectExpr("athlete_id", f"place DIV {block_seats} AS block", slot_expr)
    )


def _process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for _, meetings in groupby(rows, itemgetter(*_TILE_KEYS)):
        partner_bitmaps, athlete_by_slot = _build_partner_bitmaps(meetings)
        counts = (
            (athlete_id, None, bitmap.bit_count())
            for athlete_id, bitmap in partner_bitmaps.items()
        )
        edges = (
            (athlete_id, athlete_by_slot[slot], 0)
            for athlete_id, slot in _iter_spanning_edges(partner_bitmaps)
        )
        if partner_bitmaps:
            columns = [
                pa.array(column, pa.int64()) for column in zip(*chain(counts, edges))
            ]
            yield pa.record_batch(columns, ["athlete_id", "other", "partners"])


def _build_partner_bitmaps(
    meetings: Iterable[dict],
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the partner bitmaps of a tile's first block and the slot-to-athlete map of its second.

    An athlete's bitmap marks the slots they met on at least two dates.
    """
    met_once = defaultdict(int)
    met_twice = defaultdict(int)
    athlete_by_slot = {}
    for _, day_meetings in groupby(meetings, itemgetter("day")):
        day_bitmaps = defaultdict(int)
        for meeting in day_meetings:
            attendees = {
                slot["number"]: slot["athlete_id"] for slot in meeting["seats_b"]
            }
            athlete_by_slot |= attendees
            bitmap = sum(1 << slot_no for slot_no in attendees)
            for slot in meeting["seats_a"]:
                day_bitmaps[slot["athlete_id"], slot["number"]] |= bitmap
        for (athlete_id, slot_no), bitmap in day_bitmaps.items():
            if athlete_by_slot.get(slot_no) == athlete_id:
                bitmap &= ~(1 << slot_no)
            if met_again := met_once[athlete_id] & bitmap:
                met_twice[athlete_id] |= met_again
            met_once[athlete_id] |= bitmap
    return met_twice, athlete_by_slot


def _iter_spanning_edges(partner_bitmaps: dict[int, int]) -> Iterator[tuple[int, int]]:
    """Yield enough ``(athlete_id, slot)`` edges to connect all partners.

    Uses union-find over the slots and emits one edge per component adjacent to each athlete.
    """
    components: dict[int, int] = {}
    parents: dict[int, int] = {}
    for athlete_id, remaining in partner_bitmaps.items():
        adjacent = {}
        while remaining:
            slot = root = remaining.bit_length() - 1
            while root in parents:
                root = parents[root]
            if root != slot:
                parents[slot] = root
            adjacent[root] = components.pop(root, 1 << root)
            remaining &= ~adjacent[root]
            yield athlete_id, slot
        largest_root = max(adjacent, key=lambda root: adjacent[root].bit_count())
        components[largest_root] = sum(adjacent.values())
        parents |= {root: largest_root for root in adjacent if root != largest_root}
