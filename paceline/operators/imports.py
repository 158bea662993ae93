"""Parse raw text from exports and CSV logs into typed columns, and report dropped or misparsed values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from paceline.functions import dates, free_dates
from paceline.functions.sql import case_when, literal
from paceline.functions.text import is_blank, to_number
from paceline.operators.frames import (
    with_columns,
    aggregate_by,
    filter_without_pushdown,
)
from paceline.operators.skew import add_athlete_sums
from paceline.rules import DEFAULT_RULES, Rules
from paceline.sources.tables import ACTIVITIES

# These measures accept a decimal comma and default to 0 if unparseable; sensor readings do neither.
_ZERO_FILL_MEASURES = {
    "distance_km": "distance_text",
    "elevation_m": "elevation_text",
    "moving_s": "moving_text",
    "speed_kmh": "speed_text",
    "calories": "calories_text",
}
_NULLABLE_MEASURES = {"heart_rate": "heart_rate_text", "watts": "watts_text"}


def parse_dates(imports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``started_at`` and ``form``, the matched date format: dutch, iso, english or numeric.

    Dutch dates always get a time of noon. With ``rules.lenient_dates``, ``form`` may also be
    lenient. Both columns are null if no format matches.
    """
    # The formats are mutually exclusive, so try the most common first and skip the rest on a match.
    with_iso = with_columns(imports, _iso=dates.parse_iso_date("date_text"))
    with_non_iso_text = with_columns(
        with_iso, _other="IF(_iso IS NULL, date_text, NULL)"
    )
    with_clean_text = with_columns(
        with_non_iso_text, _words=dates.clean_date_text("_other")
    )
    parse_exprs = {
        "iso": "_iso",
        "dutch": dates.parse_dutch_date("_words", rules.unknown_month),
        "english": dates.parse_english_date("_other"),
        "numeric": dates.parse_numeric_date("_other"),
    }
    strict_parsed = _coalesce_parsed_dates(with_clean_text, parse_exprs).drop(
        "_iso", "_other", "_words"
    )
    if rules.lenient_dates == "off":
        return strict_parsed
    with_strict_result = with_columns(
        strict_parsed, _fixed="IF(form IS NULL, NULL, struct(started_at, form))"
    )
    lenient_parsed = _parse_dates_leniently(
        with_strict_result,
        "IF(form IS NULL, date_text, NULL)",
        rules.lenient_dates == "common",
    )
    return with_columns(
        lenient_parsed,
        started_at="coalesce(_fixed.started_at, started_at)",
        form="IF(started_at IS NULL, _fixed.form, 'lenient')",
    ).drop("_fixed")


def parse_measures(imports: DataFrame) -> DataFrame:
    """Add the measures as numeric columns, with null where the text is not a number."""
    measure_exprs = {
        name: to_number(text_col, decimal_comma=True)
        for name, text_col in _ZERO_FILL_MEASURES.items()
    }
    return with_columns(
        imports,
        **measure_exprs,
        **{name: to_number(text_col) for name, text_col in _NULLABLE_MEASURES.items()},
    )


def coerce_measures(imports: DataFrame) -> DataFrame:
    """Like :func:`parse_measures`, but fill nulls with 0 except for heart rate and watts."""
    return with_columns(
        parse_measures(imports),
        **{name: f"coalesce({name}, 0D)" for name in _ZERO_FILL_MEASURES},
    )


def cast_imports(imports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add all typed log columns, keeping the raw text columns. Exports have no ``activity_id``."""
    return with_columns(
        coerce_measures(parse_dates(imports, rules)), activity_id="bigint(NULL)"
    )


def build_dated_log(imports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the records with a parseable date, conformed to the log schema."""
    dated = filter_without_pushdown(
        parse_dates(imports, rules), "started_at IS NOT NULL"
    )
    return ACTIVITIES.conform(with_columns(coerce_measures(dated), activity_id="NULL"))


def get_undated_records(imports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the raw records that :func:`build_dated_log` drops."""
    undated = filter_without_pushdown(parse_dates(imports, rules), "started_at IS NULL")
    return undated.drop("started_at", "form")


def recover_unparsed_dates(
    imports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Retry the non-blank dates that :func:`parse_dates` rejects, using lenient parsing.

    Returns those records with ``started_at`` and the matched ``form``. Both stay null for malformed
    text, impossible dates and relative dates such as "yesterday", which have no reference date.
    """
    rejected = get_undated_records(
        imports.filter(f"NOT {is_blank('date_text')}"), rules
    )
    return _parse_dates_leniently(rejected, "date_text")


def repair_dates(imports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the records that :func:`parse_dates` misparses, with the old and corrected start.

    Dutch-format dates get the correct month and keep their time; an unknown month yields null.
    Numeric dates are parsed day-first for athletes whose unambiguous dates are mostly day-first.
    """
    candidates = filter_without_pushdown(
        parse_dates(imports, rules), "form IN ('dutch', 'numeric')"
    )
    vote_expr = f"IF(form = 'numeric', {dates.day_first_vote('date_text')}, 0)"
    with_votes = with_columns(
        add_athlete_sums(candidates, day_first=vote_expr),
        words=dates.clean_date_text("date_text"),
    )
    dutch_expr = dates.parse_dutch_date(
        "words", None, dates.KNOWN_MONTHS, keep_time=True
    )
    day_first_expr = dates.parse_numeric_date("date_text", day_first=True)
    repaired_expr = case_when(
        [("form = 'dutch'", dutch_expr), ("day_first > 0", day_first_expr)],
        "started_at",
    )
    comparison = with_votes.selectExpr(
        "athlete_id",
        "src_order",
        "form",
        "started_at AS old_started_at",
        f"{repaired_expr} AS new_started_at",
    )
    return filter_without_pushdown(
        comparison, "new_started_at IS DISTINCT FROM old_started_at"
    )


def profile_data_quality(imports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count blank, valid and invalid values per athlete and field, with the first invalid value."""
    text_columns = {
        "started_at": "date_text",
        **_ZERO_FILL_MEASURES,
        **_NULLABLE_MEASURES,
    }
    field_metrics = {}
    for parsed_col, text_col in text_columns.items():
        is_invalid = f"{parsed_col} IS NULL AND NOT {is_blank(text_col)}"
        field_metrics[text_col] = f"""named_struct(
            'field_name', '{text_col}',
            'n_rows', count(*),
            'n_blank', count_if({is_blank(text_col)}),
            'n_valid', count({parsed_col}),
            'n_invalid', count_if({is_invalid}),
            'first_invalid', min_by({text_col}, IF({is_invalid}, src_order, NULL)))"""
    athlete_metrics = aggregate_by(
        parse_measures(parse_dates(imports, rules)), ["athlete_id"], **field_metrics
    )
    return athlete_metrics.selectExpr(
        "athlete_id", f"inline(array({', '.join(field_metrics)}))"
    )


def _parse_dates_leniently(
    df: DataFrame, text_expr: str, only_common: bool = False
) -> DataFrame:
    """Set ``started_at`` and ``form`` using the lenient date formats."""
    df = with_columns(df, _text=free_dates.normalise_date_text(text_expr))
    if only_common:
        df = with_columns(
            df, _text=f"IF({free_dates.is_common_format('_text')}, _text, NULL)"
        )
    with_parts = with_columns(
        df,
        _date=free_dates.extract_date_part("_text"),
        _time=free_dates.extract_time_part("_text"),
    )
    parse_exprs = free_dates.parse_timestamp_candidates("_text", "_date", "_time")
    return _coalesce_parsed_dates(with_parts, parse_exprs).drop(
        "_text", "_date", "_time"
    )


def _coalesce_parsed_dates(df: DataFrame, parse_exprs: Mapping[str, str]) -> DataFrame:
    """Set ``started_at`` to the first non-null parse result, and ``form`` to its format name."""
    temp_columns = {format_name: f"_as_{format_name}" for format_name in parse_exprs}
    parsed = with_columns(
        df,
        **{
            temp_columns[format_name]: expr for format_name, expr in parse_exprs.items()
        },
    )
    started_at_expr = f"coalesce({', '.join(temp_columns.values())})"
    form_expr = case_when(
        (f"{column} IS NOT NULL", literal(name))
        for name, column in temp_columns.items()
    )
    return with_columns(parsed, started_at=started_at_expr, form=form_expr).drop(
        *temp_columns.values()
    )
