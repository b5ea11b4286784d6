"""Byte-pair encoding of one piece of text by dynamic programming over its prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is valid on its own, so every
prefix of a valid encoding is valid too (Berglund and van der Merwe, 2023). Each byte prefix therefore
has exactly one valid last token: the one that ends there and may follow the last token of the prefix
before it. A *table* lists those last tokens. It represents the encodings of all prefixes at once, and
appending bytes never changes its existing entries.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from math import inf

START_TOKEN = -1
PAIR_CACHE_SIZE = 1_000_000


class _MemoCache(dict):
    """Memoizes a single-argument function. A cache hit costs only a dictionary lookup."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        result = self[key] = self.compute(key)
        return result


class PrefixEncoder:
    """Builds last-token tables from a token-to-rank vocabulary. Every single byte must be a token.

    An Aho-Corasick automaton with lazily built states finds the tokens that end at each byte.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()} | {
            START_TOKEN: b""
        }
        self._sizes = [
            len(self.tokens.get(rank, b"")) for rank in range(max(self.tokens) + 1)
        ]
        self._beginnings = {
            token[:size] for token in ranks for size in range(len(token) + 1)
        }
        self._longest_token = max(map(len, ranks))
        self._states = _MemoCache(self._state)
        self._may_follow = _MemoCache(
            lambda token: _MemoCache(partial(self._is_valid_pair, token))
        )
        self._pair_count = 0

    def table(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of each non-empty prefix of ``piece``, resuming from the entries in ``prefix_table``."""
        last_tokens = [START_TOKEN, *prefix_table]
        transitions, _ = self._states[
            self._longest_beginning(piece[: len(prefix_table)]) if prefix_table else b""
        ]
        for byte in piece[len(prefix_table) :]:
            transitions, matches = transitions[byte]
            for prev_index, token, may_follow in matches:
                if may_follow[last_tokens[prev_index]]:
                    last_tokens.append(token)
                    break
        return last_tokens[1:]

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking through a table, or the concatenated tables of several pieces."""
        ids, end, sizes = [], len(table), self._sizes
        while end:
            ids.append(token := table[end - 1])
            end -= sizes[token]
        return ids[::-1]

    def _state(self, prefix: bytes) -> tuple[_MemoCache, list[tuple]]:
        """Build the automaton state for ``prefix``: its transitions and the tokens that end there, longest first."""
        transitions = _MemoCache(
            lambda byte: self._states[self._longest_beginning(prefix + bytes([byte]))]
        )
        suffixes = (prefix[start:] for start in range(len(prefix)))
        matches = (
            (suffix, self.ranks[suffix]) for suffix in suffixes if suffix in self.ranks
        )
        return transitions, [
            (-len(suffix), token, self._may_follow[token]) for suffix, token in matches
        ]

    def _longest_beginning(self, data: bytes) -> bytes:
        """Return the longest suffix of ``data`` that is a prefix of some token."""
        tail = data[-self._longest_token :]
        return next(
            tail[start:]
            for start in range(len(tail) + 1)
            if tail[start:] in self._beginnings
        )

    def _is_valid_pair(self, token: int, prev_token: int) -> bool:
        """Check whether applying BPE merges to the two tokens' bytes reproduces the same two tokens."""
        self._pair_count += 1
        if self._pair_count % PAIR_CACHE_SIZE == 0:
            for cache in self._may_follow.values():
                cache.clear()
        pair = [part for part in (self.tokens[prev_token], self.tokens[token]) if part]
        parts = [bytes([byte]) for byte in b"".join(pair)]
        merge_ranks = [
            self.ranks.get(left + right, inf) for left, right in pairwise(parts)
        ]
        while (rank := min(merge_ranks, default=inf)) < inf:
            merge_index = merge_ranks.index(rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del merge_ranks[merge_index]
            for i in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(merge_ranks))
            ):
                merge_ranks[i] = self.ranks.get(parts[i] + parts[i + 1], inf)
        return parts == pair
