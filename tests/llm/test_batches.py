import pyarrow as pa

from staygrade.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    CHUNK_BYTES,
    configure_arrow_batch_size,
)


def test_preserves_explicitly_configured_batch_size(spark, setting):
    setting(BATCH_BYTES_CONFIG_KEY, "16m")
    configure_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "16m"


def test_workers_receive_all_rows_in_bounded_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[len(batch)], [batch.nbytes]], ["n_rows", "n_bytes"])

    configure_arrow_batch_size(spark)
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    n_rows, n_bytes = zip(
        *texts_df.mapInArrow(get_batch_sizes, "n_rows long, n_bytes long").collect()
    )
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    assert sum(n_rows) == 2000 and max(n_bytes) < 3 * CHUNK_BYTES
