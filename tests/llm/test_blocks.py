import numpy as np
import pyarrow as pa

from patronage.llm.blocks import packed, iter_bin_batches


def test_splits_only_oversized_bins_and_preserves_all_records():
    keys = np.append(np.arange(50), np.full(200, 7))
    blocks = pa.Table.from_batches(
        [packed(pa.record_batch({"key": keys}), keys, 1000)] * 10
    ).sort_by("bin")
    batches = [
        (records["key"].to_pylist(), is_complete)
        for records, is_complete in iter_bin_batches(blocks.to_batches(7), 500, 4000)
    ]
    assert sorted(key for batch_keys, _ in batches for key in batch_keys) == sorted(
        keys.tolist() * 10
    )
    assert all(
        is_complete == (7 not in batch_keys) and len(batch_keys) < 1200
        for batch_keys, is_complete in batches
    )
    assert all(
        batch_keys.count(key) == 10
        for batch_keys, is_complete in batches
        if is_complete
        for key in batch_keys
    )
