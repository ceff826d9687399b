"""Batch tokenization that encodes each distinct word only once.

BPE tokenizers pre-tokenize text with a pattern and never merge across those splits. Text can therefore
be chunked wherever the pattern is guaranteed to split, and each chunk's token ids can be cached.
"""

import json
import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from haulstats.llm.ragged import RaggedArray

# Pre-tokenization patterns of public byte-level and word-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_CHUNK_CACHE_SIZE = 600_000
_MAX_CACHED_CHUNK_LENGTH = 40


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _byte_mask(byte for byte in range(128) if chr(byte).isalpha())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAY_PRECEDE_WIDE_SPACE_END = _byte_mask([0x80, 0x81, 0x9A, 0xC2])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder(ABC):
    """Encodes text using the tokenizer file at ``path``. Designed to be broadcast: lookup tables are built lazily."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        self._may_cut = _splits_at_word_boundaries(json.loads(self.definition))
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> Iterable[bytes]:
        """Encode each chunk independently and return its token ids as packed 32-bit integers."""

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the 32-bit token ids of each text. ``texts`` must not contain nulls."""
        text_bytes = RaggedArray.from_binary(texts)
        boundaries = (
            _find_word_boundaries(text_bytes)
            if self._may_cut
            else np.unique(text_bytes.bounds)
        )
        dict_encoded = (
            RaggedArray(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        ids = self._ids_of(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return ids.expand(
            RaggedArray(
                dict_encoded.indices.to_numpy(),
                np.searchsorted(boundaries, text_bytes.bounds),
            )
        )

    def _ids_of(self, chunks: list[bytes]) -> RaggedArray:
        if len(self._known) > _CHUNK_CACHE_SIZE:
            # Evict the newest entries, since common words tend to be cached early.
            self._known = dict(islice(self._known.items(), _CHUNK_CACHE_SIZE // 2))
        packed = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses,
            self.encode_chunks([chunks[i].decode() for i in cache_misses]),
            strict=True,
        ):
            packed[i] = ids
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._known[chunks[i]] = ids
        return RaggedArray.from_binary(pa.array(packed, pa.large_binary()), np.int32)


class LibraryEncoder(ChunkEncoder):
    """Encodes text with the ``tokenizers`` library, without adding special tokens, truncating or padding.

    Special token strings in the input are encoded as those tokens, or as plain text if ``special_tokens`` is false.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        super().__init__(path)
        self._special_tokens = special_tokens

    def encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        for batch in batched(chunks, 256):
            encoded_words = self._encode_together(
                [chunk for chunk in batch if chunk.lstrip(" \n").isalpha()]
            )
            remaining = [chunk for chunk in batch if chunk not in encoded_words]
            encoded = encoded_words | {
                chunk: array("i", ids).tobytes()
                for chunk, ids in zip(remaining, self._ids(remaining))
            }
            yield from map(encoded.get, batch)

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """Encode ``words`` as a single text, which is twice as fast, if the vocabulary has end-of-word markers."""
        if not (self._may_cut and self._ends_word is not None):
            return {}
        ids = np.array(
            self._ids([" ".join(word.lstrip() for word in words)])[0], np.int32
        )
        end_offsets = (
            (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
        ).tolist()
        if len(end_offsets) != len(words):
            return {}
        packed = ids.tobytes()
        return {
            word: packed[start:end]
            for word, start, end in zip(words, [0, *end_offsets], end_offsets)
        }

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self._special_tokens
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray | None:
        """Mask of word-final tokens, indexed by id. ``None`` unless an end-of-word suffix replaces whitespace."""
        tokenizer = self._tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not suffix or self._ids([" \n"])[0]:
            return None
        return np.array(
            [
                tokenizer.id_to_token(token_id).endswith(suffix)
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )


def _find_word_boundaries(text_bytes: RaggedArray) -> np.ndarray:
    """Return byte offsets of text boundaries, spaces or newlines after a word, and commas or periods after a letter."""
    data = text_bytes.values
    offsets = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord(","))
        | (data == ord("."))
    )
    offsets = offsets[offsets >= 2]
    previous_bytes = data[offsets - 1]
    follows_word = (previous_bytes > ord(" ")) & (
        (previous_bytes < 0x80) | ~_MAY_PRECEDE_WIDE_SPACE_END[data[offsets - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = np.where(
        data[offsets] <= ord(" "), follows_word, _IS_LETTER[previous_bytes]
    )
    is_boundary[text_bytes.bounds] = True
    return np.flatnonzero(is_boundary)


def _splits_at_word_boundaries(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer is known to split at every offset from ``_find_word_boundaries``.

    Other tokenizers must be given unsplit texts.
    """

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    whitespace_normalizer = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": WORD_LEVEL_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    normalizers = get_steps(tokenizer_config["normalizer"], "normalizers")
    pre_tokenizers = get_steps(tokenizer_config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step == whitespace_normalizer or step["type"] in ("NFC", "Lowercase")
            for step in normalizers
        )
        and all(
            step == word_splitter or step["type"] == "ByteLevel"
            for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and any(
            step == word_splitter or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n,.")
            for token in tokenizer_config["added_tokens"]
        )
    )
