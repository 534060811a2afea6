"""Test cleanup of intermediate checkpoints and round-tripping of packed records."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from concordex.llm import records
from concordex.llm.batches import slices_by_size, splitmix64
from concordex.llm.steps import SHUFFLE_CLEANUP_SETTING, checkpointed
from concordex.sources.scratch import materialize
from tests.support.frames import Stopped


def test_step_keeps_only_its_result_in_checkpoint_dir(spark):
    @checkpointed
    def step(df, should_fail):
        materialized = materialize(df)
        if should_fail:
            raise Stopped
        return materialized.groupBy("id").count()

    def list_checkpoints():
        return {
            marker.parent
            for marker in Path(spark.conf.get("spark.checkpoint.dir")).rglob("_SUCCESS")
        }

    initial_checkpoints = list_checkpoints()
    initial_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with pytest.raises(Stopped):
        step(spark.range(5), True)
    result = step(spark.range(5), False)

    (new_checkpoint,) = list_checkpoints() - initial_checkpoints
    assert all(str(new_checkpoint) in path for path in result.inputFiles())
    assert result.count() == 5
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == initial_setting


def test_hash_partitioning_groups_records_and_preserves_order(monkeypatch):
    monkeypatch.setattr(records, "RECORDS_PER_CHUNK", 50)
    input_records = np.array(
        [(k % 7 - 3, k) for k in range(1000)], [("id", "i8"), ("place", "i4")]
    )
    blocks = records.partition_by_hash(
        input_records, splitmix64(input_records["id"]), 300
    )
    chunks = list(records.received([blocks], input_records.dtype))
    assert len(blocks) == len(chunks) == 7
    assert all(
        chunk.tolist() == input_records[input_records["id"] == chunk["id"][0]].tolist()
        for chunk in chunks
    )
    assert (
        len(
            records.partition_by_hash(
                input_records[:0], splitmix64(input_records["id"][:0]), 300
            )
        )
        == 0
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_all_items_within_size_limit(sizes, limit):
    batches = [
        sizes[batch_slice]
        for batch_slice in slices_by_size(np.array(sizes, np.int64), limit)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(batch and sum(batch[1:]) < limit for batch in batches)
