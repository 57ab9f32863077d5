"""Split a stored feed into batches by receipt time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemgauge.functions.numbers import floor_div
from itemgauge.schemas import ANSWER_FEED, require_columns

DEFAULT_BATCH_COUNT = 3


def split_by_receipt_time(
    feed: DataFrame, num_batches: int = DEFAULT_BATCH_COUNT
) -> dict[str, DataFrame]:
    """Split the feed into up to ``num_batches`` equal-width ``received_at`` intervals, oldest first.

    Batch IDs are derived from the content, so a store can detect batches it has already ingested.
    """
    require_columns(feed, ANSWER_FEED.names)
    received_us = F.unix_micros(F.col("received_at").cast("timestamp"))
    min_us, max_us = feed.agg(F.min(received_us), F.max(received_us)).first()
    if min_us is None:
        return {}
    bucket = floor_div(received_us - min_us, (max_us - min_us) // num_batches + 1)
    batch_stats = feed.groupBy(bucket).agg(
        F.min(received_us),
        F.max(received_us),
        F.count("*"),
        F.bit_xor(F.xxhash64("feed_id")),
    )
    return {
        f"feed-{start}-{end}-{row_count}-{checksum:x}": feed.filter(
            F.col("received_at").between(
                *[F.timestamp_micros(F.lit(t)) for t in (start, end)]
            )
        )
        for _, start, end, row_count, checksum in sorted(batch_stats.collect())
    }
