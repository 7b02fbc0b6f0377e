import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.texts import CHUNK_BYTES, chunks, use_small_batches

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@settings(deadline=None)
@given(st.lists(st.none() | st.binary(max_size=30), min_size=1))
def test_chunks_preserve_values_and_exceed_size_limit_by_at_most_one_value(values):
    value_chunks = [
        chunk.to_pylist() for chunk in chunks(pa.array(values, pa.binary()), 10)
    ]
    assert [value for chunk in value_chunks for value in chunk] == values
    assert all(
        sum(len(value or b"") for value in chunk[:-1]) < 10 for chunk in value_chunks
    )


def test_use_small_batches_sets_batch_size_only_when_unset(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "9m")
    use_small_batches()
    assert spark.conf.get(BATCH_BYTES_SETTING) == "9m"
    spark.conf.unset(BATCH_BYTES_SETTING)
    use_small_batches()
    assert spark.conf.get(BATCH_BYTES_SETTING) == str(CHUNK_BYTES)
