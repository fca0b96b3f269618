"""Test that Arrow batch sizes are bounded and that workers release freed memory."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from fareloom.llm.tasks import map_batches


def batch_sizes(session):
    texts_df = session.range(0, 3000, 1, 1).select(
        repeat(lit("ka "), 3000).alias("text")
    )
    sizes = map_batches(
        texts_df, lambda batch: [[[batch.nbytes], [len(batch)]]], "size long, n long"
    )
    sizes, row_counts = zip(*sizes.collect())
    assert sum(row_counts) == 3000
    return sizes


def test_batch_size_is_bounded_for_long_texts(spark):
    assert max(batch_sizes(spark.newSession())) < 9 << 20


def test_respects_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert len(batch_sizes(session)) == 1


def test_worker_releases_freed_memory_between_batches(spark):
    def measure_rss_then_allocate(batch):
        with open("/proc/self/status") as status:
            rss_kb = next(
                int(line.split()[1]) for line in status if line.startswith("RssAnon")
            )
        temp_arrays = [pa.repeat(n, 1 << 17) for n in range(100)]
        del temp_arrays
        return [[[rss_kb >> 10]]]

    two_batch_df = spark.range(0, 20_000, 1, 1)
    (first_mb,), (second_mb,) = map_batches(
        two_batch_df, measure_rss_then_allocate, "megabytes long"
    ).collect()
    assert second_mb - first_mb < 30
