"""Language-agnostic, document-level text statistics, transformed to be approximately normally distributed."""

import numpy as np

from airledger.llm.kernels.arrays import splitmix64, run_bounds
from airledger.llm.kernels.strings import RangeHashes, Strings, Words

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)

# Byte categories to count. Other bytes are lowercase letters, whitespace or part of a multi-byte character.
_BYTE_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
_KIND_OF_BYTE = np.array(
    [
        next(
            (
                kind
                for kind, chars in enumerate(_BYTE_KINDS.values(), 1)
                if byte in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 4


def _count_repeated_ngrams(
    words: Words, hashes: RangeHashes, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    ngram_starts, counts = words.windows(ngram_size)
    text_id_bits = len(counts).bit_length()
    text_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    ngram_hashes = splitmix64(
        hashes.between(
            words.starts[ngram_starts], words.starts[ngram_starts + ngram_size]
        )
    )
    sorted_keys = np.sort(
        text_ids << (64 - text_id_bits) | ngram_hashes >> text_id_bits
    )
    return counts - np.bincount(
        text_ids[run_bounds(sorted_keys)[:-1]].view(np.int64), minlength=len(counts)
    )


def text_statistics(texts: Strings) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text.

    Sizes use a log transform and ratios use an arcsine square root transform. An empty text yields all zeros.
    """
    num_texts, words = len(texts), Words.of(texts)
    hashes = RangeHashes(words.data)
    text_ids = np.repeat(np.arange(num_texts), words.counts)
    word_lengths = np.diff(words.starts) - 1
    word_hashes = hashes.between(words.starts[:-1], words.starts[1:])
    is_consecutive_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    kinds = _KIND_OF_BYTE[texts.data]
    offsets = np.flatnonzero(kinds)

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    stats = {
        "words": np.log1p(words.counts),
        "word_length": np.log1p(
            np.bincount(text_ids, word_lengths, num_texts) / np.maximum(words.counts, 1)
        ),
        "short_words": arcsine_ratio(
            np.bincount(text_ids, word_lengths <= _SHORT_WORD_BYTES, num_texts),
            words.counts,
        ),
        "stutters": arcsine_ratio(
            np.bincount(text_ids[1:], is_consecutive_repeat, num_texts), words.counts
        ),
        "repeated_words": arcsine_ratio(
            _count_repeated_ngrams(words, hashes, 1), words.counts
        ),
        "repeated_phrases": arcsine_ratio(
            _count_repeated_ngrams(words, hashes, _PHRASE_WORDS), words.counts
        ),
    }
    for kind, name in enumerate(_BYTE_KINDS, 1):
        stats[name] = arcsine_ratio(
            np.diff(np.searchsorted(offsets[kinds[offsets] == kind], texts.bounds)),
            texts.lengths,
        )
    return np.column_stack([stats[name] for name in STATISTICS])
