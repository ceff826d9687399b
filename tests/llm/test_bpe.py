import hashlib
import json
import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulstats.llm import bpe, jobs
from haulstats.llm.tokenizing import LibraryEncoder, resolve_tokenizer_path
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, read_stored_rows, table
from tests.support import to_sorted_tuples

BYTES = resolve_tokenizer_path(jobs.BYTE_VOCABULARY)
WORDS = resolve_tokenizer_path(jobs.WORD_VOCABULARY)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}
ENCODERS = {BYTES: bpe.BytePairCodec(BYTES), WORDS: LibraryEncoder(WORDS)}
FRAGMENTS = [
    *" \n\t\r.,'sa1Éİ́  　\u0085\x1f汉",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "...",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs", "Cn"]),
    max_size=25,
).map("".join)


def reference_token_ids(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    return [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]


@pytest.mark.parametrize("path", [BYTES, WORDS])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_matches_reference_tokenizer(path, texts):
    assert encode_texts(ENCODERS[path], texts) == [
        reference_token_ids(path, text) for text in texts
    ]


def test_merges_match_reference_for_all_tokens_and_random_concatenations():
    tokens = REFERENCE_TOKENIZERS[BYTES].decode_batch(
        [[token_id] for token_id in range(REFERENCE_TOKENIZERS[BYTES].get_vocab_size())]
    )
    rng = random.Random(1)
    alpha_tokens = [token for token in tokens if token.isalpha()]
    texts = tokens + ["".join(rng.choices(alpha_tokens, k=5)) for _ in range(5000)]
    assert encode_texts(ENCODERS[BYTES], texts) == [
        reference_token_ids(BYTES, text) for text in texts
    ]


def test_pretokenization_matches_reference_across_code_points():
    chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s " for char in chars[start : start + 64])
        for start in range(0, len(chars), 64)
    ]
    mismatches = [
        text
        for text, ids in zip(texts, encode_texts(ENCODERS[BYTES], texts))
        if ids != reference_token_ids(BYTES, text)
    ]
    assert [hex(ord(text[0])) for text in mismatches] == []


@pytest.mark.parametrize("unit", ["a", "ab", " ", "-", "0", "汉"])
def test_encodes_very_long_word_in_linear_time(unit):
    start_time = time.process_time()
    ids = encode_texts(ENCODERS[BYTES], [unit * 100_001])
    assert time.process_time() - start_time < 20
    assert ids == [reference_token_ids(BYTES, unit * 100_001)]


def test_round_trip_handles_edge_cases_and_preserves_other_columns(spark):
    rows = [
        (doc_id, text, "x", "old") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "twice", None, None)] * 2
    docs = table(spark, f"{DOCUMENTS_SCHEMA}, `a.b` string, IDS string", rows)
    encoded = bpe.encode(docs, BYTES)
    assert encoded.columns == ["doc_id", "a.b", "ids"]
    assert sorted(row.ids for row in encoded.collect()) == sorted(
        reference_token_ids(BYTES, row[1]) for row in rows
    )
    assert to_sorted_tuples(bpe.decode(encoded, BYTES)) == [
        (row[0], row[2], row[1] or "") for row in rows[-2:] + rows[:-2]
    ]
    assert bpe.decode(bpe.encode(docs.limit(0), BYTES), BYTES).count() == 0


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    truncated_ids = (
        reference_token_ids(BYTES, "🙂")[:1] + reference_token_ids(BYTES, "a汉")[:2]
    )
    rows = [
        (0, None),
        (1, []),
        (2, [64, None, -1, 99_999, 65]),
        (3, truncated_ids),
        (4, [50256]),
    ]
    decoded = to_sorted_tuples(
        bpe.decode(table(spark, "n int, ids array<int>", rows), BYTES)
    )
    assert [text for _, text in decoded] == [
        "",
        "",
        "ab",
        REFERENCE_TOKENIZERS[BYTES].decode(truncated_ids),
        "<|endoftext|>",
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    assert (
        50256
        not in encode_texts(
            bpe.BytePairCodec(BYTES, special_tokens=False), ["<|endoftext|>"]
        )[0]
    )
    assert (
        49407
        not in encode_texts(
            LibraryEncoder(WORDS, special_tokens=False), ["<|endoftext|>"]
        )[0]
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(WORDS)


def test_encodes_whole_texts_when_word_splitting_is_unsafe(tmp_path):
    config = json.loads(REFERENCE_TOKENIZERS[BYTES].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    text = "One, two.\nThree"
    assert encode_texts(LibraryEncoder(str(path)), [text]) == [
        Tokenizer.from_file(str(path)).encode(text).ids
    ]


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    def build_expected_row(doc):
        ids = reference_token_ids(BYTES, doc["text"])
        texts = ",".join(map(str, ids)), REFERENCE_TOKENIZERS[BYTES].decode(
            ids, skip_special_tokens=False
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert to_sorted_tuples(jobs.bpe_round_trip(spark, sample_dir)) == sorted(
        map(build_expected_row, read_stored_rows(sample_dir, "documents"))
    )
