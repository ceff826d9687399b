"""Byte-level BPE with a backtracking encoder that finds the final tokens without applying each merge.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning the pair is the encoding of its own bytes. The encoder scans left to right, greedily takes the
longest token compatible with the previous one, and backtracks if there is none. Dead-end positions
are memoized, so the running time is linear in the word length.
"""

import json
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from haulstats.functions.names import column
from haulstats.llm.ragged import RaggedArray
from haulstats.llm.tasks import replace_column, sanitize_text
from haulstats.llm.tokenizing import BYTE_LEVEL_PATTERN, ChunkEncoder

_PAIR_CACHE_SIZE = 2**18
_NO_MERGE_RANK = float("inf")
_LAST_LATIN = "\u024f"
_WORD_PATTERN = regex.compile(BYTE_LEVEL_PATTERN)
_LIBRARY_SPLITTER = Split(Regex(BYTE_LEVEL_PATTERN), "isolated")


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    special_tokens: bool = True,
) -> DataFrame:
    """Replace the text column with token ``ids``, using a byte-level BPE file from the ``tokenizers`` library.

    No tokens are inserted, and there is no truncation or padding. Special token strings map to their ids, or are
    encoded as ordinary text if ``special_tokens`` is false. Null or empty text yields an empty array. Each input
    row, including duplicates, produces one output row. Other columns pass through, except an existing ``ids``.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec(tokenizer_path, special_tokens)
    )
    return replace_column(
        docs,
        text_column,
        sanitize_text(text_column),
        lambda texts: [codec.value.encode(texts).to_lists()],
        "ids array<int>",
    )


def decode(df: DataFrame, tokenizer_path: str, ids_column: str = "ids") -> DataFrame:
    """Replace the token id column with the decoded ``text``, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. Other columns pass through, except an existing ``text``.
    """
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))
    ids = F.coalesce(column(ids_column), F.array().cast("array<int>"))
    return replace_column(
        df,
        ids_column,
        ids,
        lambda id_lists: [codec.value.decode(id_lists)],
        "text string",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Like ``encode``, but also add the round-tripped text as ``decoded``. One Python worker per task does both."""
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))

    def round_trip(texts: pa.Array) -> list:
        ids = codec.value.encode(texts).to_lists()
        return [ids, codec.value.decode(ids)]

    return replace_column(
        docs,
        text_column,
        sanitize_text(text_column),
        round_trip,
        "ids array<int>, decoded string",
    )


class BytePairCodec(ChunkEncoder):
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, path: str, special_tokens: bool = True):
        super().__init__(path)
        tokenizer = json.loads(self.definition)
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        added = tokenizer["added_tokens"]
        self._added = {
            token["content"]: token["id"]
            for token in added
            if special_tokens or not token["special"]
        }

    def encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        encode_word = self._merges.encode
        added_pattern = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        split_on_added_tokens = regex.compile(f"({added_pattern or '(?!)'})").split
        for chunk in chunks:
            ids = []
            for part in split_on_added_tokens(chunk):
                if part in self._added:
                    ids.append(self._added[part])
                    continue
                for word in _split_words(part):
                    ids += encode_word(word.encode().decode("latin-1"))
            yield array("i", ids).tobytes()

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        unk_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        rows = RaggedArray.from_sizes(
            np.where((ids < 0) | (ids > unk_id), unk_id, ids),
            id_lists.value_lengths().to_numpy(),
        )
        return [str(text, "utf-8", "replace") for text in self._spellings.expand(rows)]

    @cached_property
    def _merges(self) -> "MergeTable":
        return MergeTable(json.loads(self.definition)["model"])

    @cached_property
    def _spellings(self) -> RaggedArray:
        """Lookup table from token id to bytes, with a trailing empty row for unknown ids."""
        tokenizer = json.loads(self.definition)
        vocab = tokenizer["model"]["vocab"]
        id_to_bytes = {
            token_id: token.translate(_CHAR_TO_BYTE).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in tokenizer["added_tokens"]
        }
        return RaggedArray.from_binary(
            pa.array([id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)])
        )


class MergeTable:
    """A vocabulary and its merges, indexed for backtracking. Words are Latin-1 strings, one character per byte."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self._length = {token_id: len(token) for token, token_id in vocab.items()}
        self._rank: dict[tuple[int, int], int] = {}
        # Maps each reachable token id to the (rank, left, right) of the merge that produces it.
        self._origin = {
            token_id: (-1, None, None)
            for token, token_id in vocab.items()
            if len(token) == 1
        }
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right = vocab[first], vocab[second]
            if (
                left not in self._origin
                or right not in self._origin
                or not self._stay_apart(left, right)
            ):
                continue
            self._rank[left, right] = rank
            self._origin[vocab[first + second]] = rank, left, right

        token_to_id = {
            token.translate(_CHAR_TO_BYTE): token_id
            for token, token_id in vocab.items()
            if token_id in self._origin
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for token, token_id in token_to_id.items():
            self._automaton.add_word(token, (len(token) - 1, token_id))
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._next_shorter[token_id] = next(
                (token_to_id[prefix] for prefix in prefixes if prefix in token_to_id),
                None,
            )
        self._automaton.make_automaton()
        # Precomputing all pairs would take billions of entries, so cache them on demand.
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Encode a single word into token ids."""
        longest_match = [None] * (len(word) + 1)
        # Matches are ordered by end position, so the last match for each start position is the longest.
        for end, (offset, token) in self._automaton.iter(word):
            longest_match[end - offset] = token
        tokens = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while pos < len(word):
            if token is None:
                dead_ends.add(pos)
                pos -= self._length[tokens[-1]]
                token = self._next_shorter[tokens.pop()]
            elif (
                pos + self._length[token] in dead_ends
                or tokens
                and not self._compatible(tokens[-1], token)
            ):
                token = self._next_shorter[token]
            else:
                tokens.append(token)
                pos += self._length[token]
                token = longest_match[pos]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible: no merge across their boundary precedes those that form them.

        Undoes their merges in reverse rank order. The two subtokens currently at the boundary would have
        merged only with a rank below ``rank_limit``. Rank ties go to the leftmost merge.
        """
        rank_limit = _NO_MERGE_RANK
        while self._rank.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def _split_words(text: str) -> list[str]:
    """Pre-tokenize text. Non-Latin text uses the slower library splitter, as letter classes vary by Unicode version."""
    if text.isascii() or max(text) <= _LAST_LATIN:
        return _WORD_PATTERN.findall(text)
    return [word for word, _ in _LIBRARY_SPLITTER.pre_tokenize_str(text)]


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary placeholders (U+0100 and up) back to bytes. Visible bytes are stored as is and need no entry."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 0x100))


_CHAR_TO_BYTE = _byte_alphabet()


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and tokenizer["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in tokenizer["added_tokens"]
        )
    )
