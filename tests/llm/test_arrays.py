"""The helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cabcarbon.llm.arrays import (
    UnionFind,
    HashIndex,
    binary_array,
    byte_view,
    rebatch_by_key,
)
from tests.llm.made_up import connected_components

KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


@settings(deadline=None)
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_a_hash_index_finds_what_a_list_finds(keys, others):
    found = HashIndex(np.array(keys, np.int64)).find(np.array(keys + others, np.int64))
    assert found.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + others
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_a_forest_joins_each_row_to_the_first_that_it_reaches(links):
    forest = UnionFind(30)
    pairs = np.array(links, int).reshape(-1, 2)
    for some in np.array_split(pairs, 3):
        forest.link(*some.T)
    firsts = {
        row: min(group) for row, group in enumerate(connected_components(30, links))
    }
    assert dict(zip(*forest.edges())) == {
        row: to for row, to in firsts.items() if row != to
    }


def test_bytes_are_viewed_through_slices_and_nulls():
    values = pa.array(["skipped", "é", None, "", "end", "skipped"])[1:5]
    assert binary_array(*byte_view(values)).to_pylist() == [
        "é".encode(),
        b"",
        b"",
        b"end",
    ]


def test_no_key_straddles_two_batches():
    stream = [[1, 1], [], [1, 2, 3], [3], [4]]
    batches = (pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in stream)
    cut = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert cut == [[1, 1, 1, 2], [3, 3], [4]]
