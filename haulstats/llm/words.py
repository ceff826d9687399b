"""Tokenize texts and compute 64-bit hashes of words, stems, n-grams and shingles."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from haulstats.llm.ragged import RaggedArray

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """A vocabulary (``listed``), which may contain duplicates, and each text's indices into it (``places``)."""

    listed: pa.Array
    places: RaggedArray

    def hashes(self) -> RaggedArray:
        return RaggedArray(
            _hash_words(self.listed)[self.places.values], self.places.bounds
        )


def split_words(texts: pa.Array, drop_punctuation: bool = False) -> TokenizedTexts:
    """Split each text on whitespace into lowercase words.

    With ``drop_punctuation``, any character other than a letter, mark or digit is also a separator.
    """
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary)
    bounds = np.arange(len(words) + 1)
    if drop_punctuation:
        parts = pc.ascii_split_whitespace(
            pc.replace_substring_regex(words, r"[^\pL\pM\pN]+", " ")
        )
        words = parts.flatten()
        bounds = parts.offsets.to_numpy()
    by_token = RaggedArray(np.arange(len(words), dtype=np.int32), bounds).where(
        pc.binary_length(words).to_numpy() > 0
    )
    return TokenizedTexts(
        words,
        by_token.expand(
            RaggedArray(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
        ),
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Tokenize ``texts`` with ``split_words`` and hash each word."""
    return split_words(texts).hashes()


def shared_stem_hashes(
    words: TokenizedTexts, stem_lengths: Sequence[int]
) -> Iterator[RaggedArray]:
    """For each stem length, yield the hashes of prefixes shared by distinct words anywhere in the same text.

    A text with both "idiots" and "idiotic" has the shared stem "idiot". Repeating the same word does not count.
    """
    ranks = pc.rank(words.listed, tiebreaker="dense").to_numpy().astype(np.int32)
    rank_to_index = np.zeros(len(ranks) + 1, np.int32)
    rank_to_index[ranks] = np.arange(len(ranks))
    # Words that share a stem are adjacent in sorted order.
    ordered = RaggedArray(ranks[words.places.values], words.places.bounds).distinct()
    indices = rank_to_index[ordered.values]
    pair_ends = RaggedArray(np.arange(len(indices)), ordered.bounds).where(
        np.diff(ordered.owners(), prepend=-1) == 0
    )
    for length in sorted(stem_lengths):
        adjacent_words = (
            words.listed.take(indices[pair_ends.values - lag]) for lag in (0, 1)
        )
        stems, previous_stems = (
            pc.utf8_slice_codeunits(tokens, 0, length) for tokens in adjacent_words
        )
        mask = pc.equal(stems, previous_stems)
        # Only pairs that share this stem can share a longer one.
        pair_ends, encoded = (
            pair_ends.where(mask.to_numpy(zero_copy_only=False)),
            stems.filter(mask).dictionary_encode(),
        )
        yield RaggedArray(
            _hash_words(encoded.dictionary)[encoded.indices.to_numpy()]
            * _ODD_MULTIPLIER,
            pair_ends.bounds,
        )


def ngram_hashes(words: RaggedArray, offsets: Sequence[int]) -> RaggedArray:
    """Hash the n-gram at ``offsets`` from each word position, skipping n-grams that run past the end of the text.

    ``(0, 1, 2)`` gives trigrams, and ``(0, 2)`` gives skip-grams that skip one word.
    """
    count = max(len(words.values) - offsets[-1], 0)
    hashes = np.full(count, xxh3_64_intdigest(repr(tuple(offsets)).encode()), np.uint64)
    for offset in offsets:
        hashes ^= words.values[offset : offset + count]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    row_ids = words.owners()
    return RaggedArray.from_sizes(
        hashes[row_ids[:count] == row_ids[offsets[-1] :]],
        np.maximum(words.sizes - offsets[-1], 0),
    )


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` words. A shorter text is padded to one shingle, unless it has no words."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    if pad_sizes.any():
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
        words = RaggedArray.from_sizes(padded, words.sizes + pad_sizes)
    return ngram_hashes(words, range(width))


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))
