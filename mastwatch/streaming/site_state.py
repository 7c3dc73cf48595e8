"""Streaming state with a few rows per site, stored in tables partitioned by ``site_bucket``.

A batch reads and rewrites only the buckets that contain its sites.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from mastwatch.functions.compose import stack_tables
from mastwatch.sources.store import Transaction, repartition_for_write
from mastwatch.workspace import checkpoint

SITE_BUCKET = "site_bucket"
SITE_BUCKETS = 32


def update_sites(
    txn: Transaction,
    table: str,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge the changes with the stored rows using ``merge_fn`` and overwrite affected buckets."""
    bucket = pmod(xxhash64("site"), lit(SITE_BUCKETS)).cast("int")
    df = checkpoint(changes)
    bucket_ids = [bucket_id for (bucket_id,) in df.select(bucket).distinct().collect()]
    if table in txn:
        df = stack_tables([df, txn.read(table, bucket_ids).drop(SITE_BUCKET)])
    merged = merge_fn(df).withColumn(SITE_BUCKET, bucket)
    txn.replace(
        table, repartition_for_write(merged, SITE_BUCKET), [SITE_BUCKET], bucket_ids
    )
