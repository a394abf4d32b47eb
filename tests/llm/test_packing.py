"""Tests for sequence packing: lossless token id round trips and sequence counts against sequential best fit."""

import bisect
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from shelftrail.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    min_additional_sequences,
)
from tests.llm.support import (
    create_documents_df,
    library_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, create_df


def count_packed_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_packs_every_token_exactly_once(spark):
    docs = [
        *((doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(60)),
        (99, 127 * " a"),
        *make_edge_case_documents(),
    ]
    expected = []
    for doc_id, text in docs:
        token_ids = [*library_ids(text), 2]
        boundaries = sorted({0, *range(len(token_ids), 0, -128)})
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            payload = struct.pack(f"<{end - start}I", *token_ids[start:end])
            expected.append(
                (doc_id, chunk_index, start, end - start, payload, zlib.crc32(payload))
            )
    packed_rows = pack_documents(
        create_documents_df(spark, docs), capacity=128
    ).collect()
    assert_rows_equal(
        [(*row[:4], bytes(row.ids), row.ids_crc32) for row in packed_rows], expected
    )
    assert (
        count_packed_sequences(packed_rows, 128)
        <= count_best_fit_bins([row.length for row in packed_rows], 128) + 1
    )


@pytest.mark.parametrize(
    "shortest, longest", [(1, 1), (1, 40), (60, 130), (1, 256), (129, 256)]
)
def test_sequence_count_is_within_one_percent_of_sequential_best_fit(
    spark, shortest, longest
):
    rng = random.Random(6)
    lengths = [rng.randint(shortest, longest) for _ in range(3000)]
    packed_rows = pack_best_fit(
        create_df(spark, "id bigint, length bigint", enumerate(lengths)), 256, ["id"]
    ).collect()
    assert sorted(row.id for row in packed_rows) == list(range(3000))
    assert count_packed_sequences(packed_rows, 256) <= 1.01 * count_best_fit_bins(
        lengths, 256
    )


def test_selects_tightest_fit_and_breaks_ties_by_rank(spark):
    chunks_df = create_df(
        spark,
        "name string, length int",
        [("e", 3), ("d", 3), ("c", 6), ("b", 7), ("a", 8)],
    )
    expected = [
        ("a", 8, 0, 0),
        ("b", 7, 1, 0),
        ("c", 6, 2, 0),
        ("d", 3, 1, 7),
        ("e", 3, 2, 6),
    ]
    assert_rows_equal(pack_best_fit(chunks_df, 10, ["name"]), expected)


def test_assembles_documents_in_offset_order(spark):
    [sequence] = assemble_sequences(
        pack_documents(create_documents_df(spark, [(1, "one"), (2, "two and three")]))
    ).collect()
    expected = [*library_ids("two and three"), 2, *library_ids("one"), 2]
    assert list(
        struct.unpack("<6I", sequence.ids)
    ) == expected and sequence.offsets == [0, 4]


def test_min_additional_sequences_accounts_for_total_length_and_chunk_count():
    assert min_additional_sequences(Counter({4: 6}), Counter(), 10) == 3
    assert min_additional_sequences(Counter({4: 2, 1: 30}), Counter({3: 2}), 10) == 4
    assert min_additional_sequences(Counter({2: 2}), Counter({4: 1}), 10) == 0


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, [])).isEmpty()
