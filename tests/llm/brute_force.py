"""Brute-force reference implementations of the built-in corpus queries."""

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from watchlist_spark.llm.bpe import SPLIT_PATTERN
from watchlist_spark.llm.queries import RANKS, TOKENIZER
from watchlist_spark.llm.tokens import get_vocabulary_path

TextsById = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def library_tokenizer(name: str = TOKENIZER) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def library_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def rank_encoding(name: str = RANKS) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def secret_scan(texts: TextsById) -> list[tuple]:
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    result = []
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), priority, kind, match.end())
            for priority, (kind, (pattern, group, min_length)) in enumerate(
                rules.items()
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = Counter(kind for _, _, kind, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        result.append(
            (doc_id, *(counts[kind] for kind in rules), sha256(serialized_spans))
        )
    return result


def sequence_packing(texts: TextsById, capacity: int = 2048) -> list[tuple]:
    result = []
    for doc_id, text in texts.items():
        ids = [*library_ids(text), 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            result.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(id_bytes(ids[start:end])),
                )
            )
    return result


def quality_rules(texts: TextsById) -> list[tuple]:
    result = []
    for doc_id, text in texts.items():
        doc_words = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        ngrams = [
            tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
        ]
        counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
        symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(doc_words) < 20 or 100 * len(repeated_positions) > 30 * len(
            doc_words
        )
        metrics = (
            len(doc_words),
            sum(map(len, doc_words)),
            symbol_count,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        result.append((doc_id, *metrics, failed))
    return result


def token_store(texts: TextsById) -> list[tuple]:
    result, start = [], 0
    for doc_id in sorted(texts):
        ids = [*library_ids(texts[doc_id]), 2]
        result.append((doc_id, start, len(ids), zlib.crc32(id_bytes(ids))))
        start += len(ids)
    return result


def simhash(text: str | None) -> int:
    doc_words = words(lower(text))
    shingles = [
        " ".join(doc_words[start : start + 4])
        for start in range(max(len(doc_words) - 3, bool(doc_words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each key to the smallest key in its component, linking fingerprints within Hamming ``max_distance``."""
    component_ids: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in component_ids:
                component_ids[key], fingerprint = root, fingerprints[key]
                stack += [
                    other
                    for other, bits in fingerprints.items()
                    if ((fingerprint ^ bits) % 2**64).bit_count() <= max_distance
                ]
    return component_ids


def simhash_dedup(texts: TextsById) -> list[tuple]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in connected_components(fingerprints, 4).items()
    ]


def repeated_word_positions(texts: TextsById, size: int) -> dict[int, set[int]]:
    first_doc_by_ngram, positions = {}, {}
    for doc_id in sorted(texts):
        doc_words, positions[doc_id] = words(texts[doc_id]), set()
        for start in range(len(doc_words) - size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(doc_words[start : start + size]), doc_id
                )
                < doc_id
            ):
                positions[doc_id].update(range(start, start + size))
    return positions


def substring_dedup(texts: TextsById) -> list[tuple]:
    result = []
    for doc_id, removed_positions in repeated_word_positions(texts, 13).items():
        doc_words = words(texts[doc_id])
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        )
        result.append(
            (doc_id, len(doc_words), len(removed_positions), sha256(deduplicated_text))
        )
    return result


def bpe_round_trip(texts: TextsById) -> list[tuple]:
    encoded = {
        doc_id: rank_encoding().encode_ordinary(text or "")
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id] or ""))
        for doc_id, ids in encoded.items()
    ]


def licence_scan(texts: TextsById) -> list[tuple]:
    raw_phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    phrases = {label: phrase.split() for label, phrase in raw_phrases.items()}
    result = []
    for doc_id, text in texts.items():
        doc_words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        matches = [
            (start, label)
            for start in range(len(doc_words))
            for label, phrase in phrases.items()
            if doc_words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        result.append(
            (
                doc_id,
                len(doc_words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return result


def rank_by_cosine_similarity(
    vectors: dict[int, list[float]], query_id: int
) -> list[tuple[int, float]]:
    """Return (id, cosine similarity to the query) for every other vector, most similar first."""
    query = np.array(vectors[query_id])
    scored = [
        (
            vec_id,
            float(
                (query * vector).sum() / np.linalg.norm(query) / np.linalg.norm(vector)
            ),
        )
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    ]
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))
