"""Job that erases all personal data of athletes who have revoked access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.operators.revocations import erasure_receipt, find_revocations
from paceline.operators.skew import apply_join_hint
from paceline.sources.scratch import materialize_and_count
from paceline.sources.store import Version, read_all_versions, publish
from paceline.sources.tables import (
    ACTIVITIES,
    ATHLETE_ZONES,
    CSV_FILES,
    DETAIL_RESPONSES,
    GEAR_PERIODS,
    IMPORT_ROWS,
    LANDED_FETCHES,
    PAGE_RESPONSES,
)

RECEIPT_TABLE = "receipt"
PERSONAL_DATA_TABLES = (
    ACTIVITIES,
    IMPORT_ROWS,
    CSV_FILES,
    PAGE_RESPONSES,
    DETAIL_RESPONSES,
    LANDED_FETCHES,
    GEAR_PERIODS,
    ATHLETE_ZONES,
)


def erase_revoked_athletes(spark: SparkSession, data_dir: str, output: str) -> Version:
    """Republish every personal data table without the athletes who have revoked access.

    All other rows and their columns are unchanged. The receipt records each athlete's row counts
    in the input and the written tables, and is published only if no other athlete lost a row.

    Jobs never delete old files, so this one fails before writing if an earlier version or an
    aborted run in ``output`` contains rows of a revoked athlete. Use a new folder in that case.
    """
    input_tables = {
        table.name: spark.read.parquet(table.path_in(data_dir))
        for table in PERSONAL_DATA_TABLES
    }
    revoked, n_revoked = materialize_and_count(
        find_revocations(
            input_tables[PAGE_RESPONSES.name], input_tables[LANDED_FETCHES.name]
        )
    )
    revoked_ids = apply_join_hint(revoked.select("athlete_id"), n_revoked)

    existing_rows = read_all_versions(
        spark, output, list(input_tables), "athlete_id bigint"
    )
    if (
        existing_rows is not None
        and not existing_rows.join(revoked_ids, "athlete_id", "left_semi").isEmpty()
    ):
        raise FileExistsError(
            f"earlier files in {output} hold rows of athletes to be erased"
        )

    def exclude_revoked(df: DataFrame) -> DataFrame:
        return df.join(
            revoked_ids, df["athlete_id"] == revoked_ids["athlete_id"], "left_anti"
        )

    with publish(spark, output) as draft:
        draft.replace_all(
            {name: exclude_revoked(df) for name, df in input_tables.items()}
        )
        output_tables = {name: draft.read(name) for name in input_tables}
        draft.replace(
            RECEIPT_TABLE, erasure_receipt(input_tables, output_tables, revoked)
        )
        mismatches = draft.read(RECEIPT_TABLE).filter(
            "rows_after <> IF(revoked_at IS NULL, rows_before, 0)"
        )
        if not mismatches.isEmpty():
            raise RuntimeError(
                f"the tables in {data_dir} changed while they were being copied"
            )
    return draft
