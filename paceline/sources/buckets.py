"""Hash bucketing that divides a table updated by key into buckets of roughly equal size.

Buckets are assigned by linear hashing (Litwin, 1980): each new bucket takes half the keys of one
existing bucket and leaves the rest unchanged, so a table can grow without a full rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Target average bucket size on disk, and the Spark config key that overrides it.
BUCKET_BYTES = 16 << 20
BUCKET_BYTES_SETTING = "spark.paceline.bucketBytes"
# At this limit buckets grow in size instead of number, which bounds the directory listing.
MAX_BUCKETS = 1 << 16
# Approximate size of one value in Parquet, for estimating a table's size before it is written.
VALUE_BYTES = 4


def get_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Return the number of buckets for a table of the given size."""
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))
    return min(table_bytes // bucket_bytes + 1, MAX_BUCKETS)


def bucket_expr(column: str, n_buckets: int) -> str:
    """Build a SQL expression that computes a row's bucket ID."""
    modulus = 1 << n_buckets.bit_length()
    hash_expr = f"pmod(xxhash64({column}), {modulus})"
    return (
        f"int(IF({hash_expr} < {n_buckets}, {hash_expr}, {hash_expr} - {modulus // 2}))"
    )


def get_bucket_ids(df: DataFrame, column: str, n_buckets: int) -> list[int]:
    """Return the sorted, distinct IDs of the buckets that the rows hash to."""
    if n_buckets == 1:
        return [0]
    buckets_df = df.selectExpr(bucket_expr(column, n_buckets)).distinct()
    return sorted(bucket for (bucket,) in buckets_df.collect())


def get_buckets_to_split(n_buckets: int, n_target_buckets: int) -> list[int]:
    """Return the existing buckets that must be split to reach the target bucket count."""
    modulus = 1 << n_buckets.bit_length()
    hash_slots = (
        new_bucket % modulus for new_bucket in range(n_buckets, n_target_buckets)
    )
    return sorted(
        {slot if slot < n_buckets else slot - modulus // 2 for slot in hash_slots}
    )
