"""Input table definitions and their schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paceline.sources.filesystem import Location, hash_file_listing
from paceline.sources.store import has_data, is_job_output, get_latest_version


@dataclass(frozen=True, eq=False)
class Table:
    """The name and schema of an input table."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def path_in(self, data_dir: str) -> str:
        """Return the table's path within the input data directory."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` using the declared schema, without validation."""
        return spark.read.schema(self.ddl).parquet(self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str | None) -> DataFrame:
        """Read Parquet files or a job's output directory, failing fast on missing columns.

        Returns an empty DataFrame if ``path`` is None, as for an omitted optional input.
        """
        if path is None:
            return self.empty(spark)
        if is_job_output(spark, path):
            df = get_latest_version(spark, path).read(self.name)
        else:
            df = spark.read.parquet(path)
        missing_cols = [column for column in self.columns if column not in df.columns]
        if missing_cols:
            raise ValueError(
                f"{self.name} at {path} lacks columns: {', '.join(missing_cols)}"
            )
        return self.conform(df)

    def read_if_present(self, spark: SparkSession, path: str | None) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if nothing has been written yet."""
        return self.read(spark, path if has_data(spark, path) else None)

    def identity(self, spark: SparkSession, path: str | None) -> str:
        """Return a fingerprint of the table that changes with its location or version."""
        if not has_data(spark, path):
            return "nothing"
        if is_job_output(spark, path):
            folders = get_latest_version(spark, path).folders(self.name)
            return hashlib.sha256(" ".join(folders).encode()).hexdigest()
        return f"files {hash_file_listing(spark, path)}"

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a landing directory of Parquet files, or a single file, as a stream."""
        landing = Location(spark, path)
        parent_dir, _, basename = landing.uri.rpartition("/")
        # The file source requires a directory or a glob, so pass a single file as a glob.
        source_path = (
            f"{parent_dir}/{{{basename}}}" if landing.is_file() else landing.uri
        )
        reader = spark.readStream.schema(self.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(source_path)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimiser recognises as empty."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


# The stored activity log: one row per session. (athlete_id, src_order) is unique.
ACTIVITIES = Table(
    "activities",
    {
        "athlete_id": "bigint",
        "src_order": "bigint",
        "activity_id": "bigint",
        "started_at": "timestamp_ntz",
        "activity_name": "string",
        "activity_type": "string",
        "distance_km": "double",
        "elevation_m": "double",
        "moving_s": "double",
        "speed_kmh": "double",
        "heart_rate": "double",
        "watts": "double",
        "gear": "string",
        "calories": "double",
    },
)

# Legacy exports, already split into string fields. (athlete_id, src_order) is unique.
IMPORT_ROWS = Table(
    "import_rows",
    {
        "athlete_id": "bigint",
        "src_order": "bigint",
        "date_text": "string",
        "activity_name": "string",
        "activity_type": "string",
        "distance_text": "string",
        "elevation_text": "string",
        "moving_text": "string",
        "speed_text": "string",
        "heart_rate_text": "string",
        "watts_text": "string",
        "gear": "string",
        "calories_text": "string",
    },
)

# One complete CSV log per athlete.
CSV_FILES = Table("csv_files", {"athlete_id": "bigint", "csv_text": "string"})

# Listing pages from one refresh run. Rows with the same (athlete_id, page_no) are duplicates.
PAGE_RESPONSES = Table(
    "page_responses",
    {
        "athlete_id": "bigint",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)

# Responses to per-session detail calls. Rows with the same response_id are duplicates.
DETAIL_RESPONSES = Table(
    "detail_responses",
    {
        "response_id": "bigint",
        "athlete_id": "bigint",
        "activity_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)

# One row per complete fetch for an athlete. Rows with the same fetch_id are duplicates.
LANDED_FETCHES = Table(
    "landed_fetches",
    {
        "fetch_id": "bigint",
        "athlete_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
        "page_list": "array<struct<page_no: int, http_status: int, body: string>>",
        "detail_list": "array<struct<activity_id: bigint, http_status: int, body: string>>",
    },
)

GEAR_NAMES = Table("gear_names", {"gear_id": "string", "gear": "string"})

# Gear validity periods per athlete and activity type; a null bound is open-ended.
GEAR_PERIODS = Table(
    "gear_periods",
    {
        "period_id": "bigint",
        "athlete_id": "bigint",
        "activity_type": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "gear": "string",
    },
)

# Per-athlete upper bounds for heart-rate zones 1 to 4.
ATHLETE_ZONES = Table(
    "athlete_zones",
    {
        "athlete_id": "bigint",
        "z1_below": "int",
        "z2_below": "int",
        "z3_below": "int",
        "z4_below": "int",
    },
)

# User-defined keyword rules; match_on is "type" or "name".
CATEGORY_RULES = Table(
    "category_rules",
    {
        "rule_id": "bigint",
        "rule_order": "int",
        "match_on": "string",
        "keyword": "string",
        "category": "string",
    },
)
