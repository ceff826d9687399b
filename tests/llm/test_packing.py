import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulstats.llm import jobs
from haulstats.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    shortest_pack_first,
    build_slot_table,
)
from haulstats.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_stored_rows,
    table,
)
from tests.support import to_sorted_tuples

WORD_TOKENIZER_PATH = resolve_tokenizer_path(jobs.WORD_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER_PATH)
PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def document_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]


def sequence_lengths(chunks, max_length):
    """Return sequence lengths, asserting that IDs and offsets are contiguous from 0 and lengths fit ``max_length``."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 24:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = shortest_pack_first(Counter(lengths), 24)
    assert sorted(pack_lengths) == sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.sequences)
    )
    assigned_lengths = [
        length
        for p in patterns
        for length, count in p.runs
        for _ in range(count * p.sequences)
    ]
    assert sorted(assigned_lengths) == sorted(lengths)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    assert (
        len(
            shortest_pack_first(
                {length: 10**12 // length for length in range(1, 513)}, 512
            )
        )
        <= 2 * 512
    )


def test_candidate_slots_are_bounded_for_skewed_lengths():
    histogram = dict.fromkeys(range(257, 512), 10) | {1: 300_000}
    slots = [
        slot
        for slot in build_slot_table(shortest_pack_first(histogram, 512)).to_pylist()
        if slot["length"] == 1
    ]
    assert len({slot["first_rank"] for slot in slots}) > 200
    assert sum(slot["band_width"] for slot in slots) <= 2 * histogram[1]


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(random_words(1, 3000))]),
        (None, "no id"),
        (4, "a"),
        (99, "a " * 63),
    ]
    docs = table(
        spark,
        f"{DOCUMENTS_SCHEMA}, length string, ids string",
        [(*row, "x", "y") for row in rows],
    )
    packed = pack(
        tokenize_and_chunk(docs, WORD_TOKENIZER_PATH, end_id=2, max_length=64), 64
    )
    chunks = packed.collect()
    sequence_lengths(chunks, 64)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=7).collect()
    }
    sequence_tokens = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }

    actual = [
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            *sequence_tokens[c.sequence_id][c.offset :][: c.length],
        )
        for c in chunks
    ]
    expected = [
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in ((doc_id, document_token_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    assert Counter(actual) == Counter(expected)
    for sequence_id, row in sequences.items():
        assert sequence_tokens[sequence_id][row.n_tokens :] == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (64 - row.n_tokens)
        )


def test_packing_is_partition_independent_and_contiguous_for_skewed_lengths(spark):
    rows = [
        (doc_id, 0, 5 if doc_id % 2 else 1 + doc_id % 31, "old")
        for doc_id in range(4000)
    ]
    single_partition, multi_partition = (
        pack(table(spark, f"{PIECES_SCHEMA}, offset string", rows, partitions), 32)
        for partitions in (1, 7)
    )
    assert single_partition.columns == [
        "doc_id",
        "start",
        "length",
        "sequence_id",
        "offset",
    ]
    assert to_sorted_tuples(single_partition) == to_sorted_tuples(multi_partition)
    assert sum(sequence_lengths(single_partition.collect(), 32)) == sum(
        row[2] for row in rows
    )


def test_empty_input_returns_no_chunks(spark):
    assert jobs.build_packing_plan(documents(spark, [])).count() == 0


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 32"):
        pack(table(spark, PIECES_SCHEMA, [(1, 0, 4), (2, 0, length)]), 32)


def test_job_packs_every_token_with_little_padding(spark, sample_dir):
    ids = {
        doc["doc_id"]: np.array(document_token_ids(doc["text"]), "<u4")
        for doc in read_stored_rows(sample_dir, "documents")
    }
    chunks = jobs.packed_documents(spark, sample_dir).collect()
    assert all(
        c.ids_crc32 == zlib.crc32(ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )
    lengths = sequence_lengths(chunks, 4096)
    assert sum(map(len, ids.values())) == sum(lengths) > 0.98 * 4096 * len(lengths)
