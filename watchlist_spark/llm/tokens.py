"""Batch text tokenization that encodes each distinct word only once."""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from watchlist_spark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    python_values,
)
from watchlist_spark.llm.corpus import cache_per_worker

ID = np.dtype("<u4")

# Each worker caches the first words it sees, which include the frequent ones. A full cache is about 100 MB.
WORD_CACHE_SIZE = 690_000
MAX_CACHED_WORD_BYTES = 32

WORDS_PER_CALL = 32

# Possible leading bytes of a UTF-8 whitespace or control character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that precede a visible character.

    The byte-level pre-tokenizer regex always splits at these offsets, so each side can be tokenized independently.
    """
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    return space_offsets[~_MAY_BE_SPACE[data[space_offsets + 1]]]


class TextEncoder:
    """Encodes texts using ``encode_batch``, which maps byte strings to token ids packed as ``ID`` bytes.

    With ``by_word``, texts are first split at ``find_word_starts`` and wherever an ASCII letter is followed by an
    ASCII non-letter, consistent with the byte-level pre-tokenizer regex. Only uncached words are then encoded.
    """

    def __init__(
        self, encode_batch: Callable[[list[bytes]], Iterable[bytes]], by_word: bool
    ):
        self._encode_all = encode_batch
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, byte_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[byte_offsets] = True
        if self._by_word:
            is_letter = (data | 0x20) - ord("a") < 26
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_boundary[find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = flatten_bytes(
            self._ids_of(python_values(words.dictionary)).take(words.indices)
        )
        ids = id_bytes.view(ID)
        offsets = word_offsets[np.searchsorted(boundaries, byte_offsets)] // ID.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        encoded = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            miss_indices,
            self._encode_all([words[i] for i in miss_indices]),
            strict=True,
        ):
            encoded[i] = ids
        indices_to_cache = miss_indices[: WORD_CACHE_SIZE - len(self._known)]
        self._known.update(
            (words[i], encoded[i])
            for i in indices_to_cache
            if len(words[i]) <= MAX_CACHED_WORD_BYTES
        )
        return pa.array(encoded, pa.large_binary())


def broadcast_hf_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Return a callable that gives tasks the encoder for a Hugging Face ``tokenizers`` file.

    Only the driver needs access to the file. No special tokens are added, and special-token strings
    in the input are encoded as ordinary text.
    """
    return cache_per_worker(
        spark, _build_hf_encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def _build_hf_encoder(tokenizer_json: str) -> TextEncoder:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(texts: list[bytes]) -> Iterator[list[int]]:
        return (
            tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[
                0
            ].ids
            for text in texts
        )

    if not _is_plain_byte_level(tokenizer):
        return TextEncoder(
            lambda texts: (array("I", ids).tobytes() for ids in tokenize(texts)),
            by_word=False,
        )
    vocabulary = tokenizer.get_vocab()
    token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[bytes]) -> list[bytes]:
        """Encode words in groups to amortize call overhead, then recover word boundaries from token sizes."""
        concatenated = b"".join(words)
        offsets = sizes_to_offsets(list(map(len, words)))
        can_merge = np.isin(
            offsets,
            find_word_starts(np.frombuffer(concatenated, np.uint8)),
            kind="table",
        )
        can_merge[:-1] &= np.diff(offsets) > 1
        can_merge[::WORDS_PER_CALL] = False
        word_groups = [
            concatenated[start:end]
            for start, end in pairwise(offsets[~can_merge].tolist())
        ]
        ids = np.fromiter(chain.from_iterable(tokenize(word_groups)), ID)
        return python_values(
            to_binary_array(
                ids, np.searchsorted(sizes_to_offsets(token_sizes[ids]), offsets)
            )
        )

    return TextEncoder(encode_words, by_word=True)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and maps each byte to one token character."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(tokenizer.model, models.BPE)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer is not None)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
    )
