"""Test that document scans keep memory usage low. The texts are synthetic random hex strings."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from stridelake.llm.tasks import map_texts, prepare_workers


def get_off_heap_bytes(spark) -> int:
    pool = getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$")
    return getattr(pool, "MODULE$").getMetricValue(None)


def test_text_scan_does_not_retain_row_groups_off_heap(spark, tmp_path):
    rng = random.Random(0)
    num_rows = 4096
    total_bytes = 64 << 20
    texts = [rng.randbytes(total_bytes // num_rows // 2).hex() for _ in range(num_rows)]
    pq.write_table(
        pa.table({"text": texts}), tmp_path / "texts.parquet", compression="none"
    )
    docs = spark.newSession().read.parquet(str(tmp_path))

    def compute_lengths(batch):
        return {"length": [len(text) for text in batch["text"].to_pylist()]}

    baseline_bytes = get_off_heap_bytes(spark)
    assert (
        map_texts(docs, compute_lengths, "length long").groupBy().sum().first()[0]
        == total_bytes
    )
    assert get_off_heap_bytes(spark) - baseline_bytes < total_bytes / 2


def test_reduces_reader_batch_size_unless_explicitly_configured(spark):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "32")
    for session in (default_session, configured_session):
        prepare_workers(session)
    assert (
        default_session.conf.get(config_key),
        configured_session.conf.get(config_key),
    ) == ("256", "32")
