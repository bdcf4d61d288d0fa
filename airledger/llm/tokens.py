"""Encode text as token ids using a ``tokenizers`` file."""

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from airledger.llm.kernels.arrays import lengths_to_bounds
from airledger.llm.kernels.strings import SPACE, Strings

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Regex engines may classify characters differently outside these stable Unicode blocks: Latin
# through Cyrillic, general punctuation through currency symbols, kana, common Han and Hangul.
_STABLE_UNICODE_PATTERN = r"\A[\x{0}-\x{52F}\x{1E00}-\x{20BF}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}]*\z"
# Above this size, a single run of same-class characters can overflow tiktoken's regex stack.
_FAST_PATH_BYTES = 1 << 18
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _to_tiktoken_encoding(config: dict) -> Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to ``tiktoken``; return ``None`` for other tokenizers."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_standard_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    unsupported_options = (
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not uses_standard_split
        or any(unsupported_options)
    ):
        return None
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return Encoding(
        "byte-level", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _encode_by_words(
    texts: Strings, encoding: Encoding, token_lengths: np.ndarray
) -> Strings:
    """Return the packed token ids of each text, encoding each distinct word only once.

    Tokens never cross the boundary before a space that is followed by a visible ASCII character, and
    each side is pre-tokenized independently. Texts can therefore be safely split and concatenated there.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE) & (data[1:] - np.uint8(0x21) <= 0x7E - 0x21)
    is_boundary[texts.bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = Strings(data, word_bounds).to_arrow().dictionary_encode()
    text_offsets = np.searchsorted(word_bounds, texts.bounds)
    distinct_words = Strings.of(words.dictionary)
    indices = words.indices.to_numpy()

    # A text's first word may not start at a safe boundary, so each one starts a new encoder call.
    batch_bounds = np.unique(
        [*indices[text_offsets[text_offsets < len(indices)]], len(distinct_words)]
    )
    batches = (
        Strings(distinct_words.data, distinct_words.bounds[batch_bounds])
        .to_arrow()
        .to_pylist()
    )
    encoded = [
        encoding.encode_to_numpy(batch.decode(), disallowed_special=())
        for batch in batches
    ]
    ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *encoded])
    token_lookup = Strings.pack(
        ids,
        np.searchsorted(lengths_to_bounds(token_lengths[ids]), distinct_words.bounds),
    )
    word_tokens = Strings.of(token_lookup.to_arrow().take(words.indices))
    return Strings(word_tokens.data, word_tokens.bounds[text_offsets])


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer, loaded once per Python worker. Its size is proportional to the vocabulary.

    Uses ``tiktoken`` where possible, which produces the same ids many times faster. Very large texts
    and texts with special tokens or rare scripts fall back to the original tokenizer.
    """

    engines: Broadcast
    special_tokens: tuple[str, ...]

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load and broadcast a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        token_lengths = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        engines = spark.sparkContext.broadcast(
            (tokenizer, _to_tiktoken_encoding(config), token_lengths)
        )
        return SharedTokenizer(
            engines, tuple(token["content"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text in a non-null binary column. No special tokens are added."""
        tokenizer, fast_encoding, token_lengths = self.engines.value
        strings = texts.cast(pa.binary()).view(pa.string())
        use_fast_path = np.asarray(
            pc.match_substring_regex(strings, _STABLE_UNICODE_PATTERN)
        ) & (fast_encoding is not None)
        use_fast_path &= Strings.of(texts).lengths <= _FAST_PATH_BYTES
        if self.special_tokens:
            special_token_pattern = "|".join(
                rf"\Q{token}\E" for token in self.special_tokens
            )
            use_fast_path &= ~np.asarray(
                pc.match_substring_regex(strings, special_token_pattern)
            )
        ids, bounds = _encode_by_words(
            Strings.of(pc.if_else(use_fast_path, texts, b"")),
            fast_encoding,
            token_lengths,
        ).unpack(TOKEN_ID_DTYPE)
        encoded = np.split(ids, bounds[1:-1])
        for row in np.flatnonzero(~use_fast_path):
            text = texts[row].as_py().decode(errors="replace")
            encoded[row] = np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
            )
        return encoded
