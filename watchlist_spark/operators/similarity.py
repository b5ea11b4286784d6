"""Exact similarity joins on names, using blocking to avoid a cross join.

Both joins generate blocking keys such that similar names are guaranteed to share at least one, and
compare only names that share a key. A hot key, such as the suffix of "... trading company", is
iteratively refined into more specific keys before it is joined on. This limits the comparisons
per key without losing any matches.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import chain, combinations, product, repeat
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from watchlist_spark.operators.frames import (
    repartition_for_fanout,
    union_all,
    with_costly_column,
)
from watchlist_spark.operators.joins import broadcast_if_small, measured, with_join_hint
from watchlist_spark.storage import checkpoint, materialize

MAX_EDITS = 2
PIECE_BITS = 2
PIECES = 2**PIECE_BITS

# Number of passes that extend a key by a third of the remaining text. Later passes use two quarters.
PASSES_BY_THIRDS = 3

# A key shared by more than this many names is treated as a hot key.
CROWDED = 256

# If a key is still hot with this many rare trigrams, its names are true near-duplicates.
MAX_KEY_TRIGRAMS = 4

# Per-row overhead of a join's hash table (excluding the name), and the table's size limit per task.
INDEX_ROW_BYTES = 96
INDEX_BYTES_PER_TASK = 32 * 1024 * 1024

# Columns required for the edit distance comparison.
_NAME = ("form", "size", "fingerprint")


class KeyRefinement(NamedTuple):
    """A strategy for refining a blocking ``key`` into more specific keys.

    Each name expands to many rows. Hashes don't compress, so the rows are shuffled without their
    new keys and the join recomputes them.
    """

    choices: Callable[[DataFrame], DataFrame]
    """Explodes each row into one row per refined key, with columns identifying that key."""
    key: str
    """SQL expression for the refined key of an exploded row."""
    columns: list[str]
    """The other output columns. ``can_refine`` indicates whether the key can be refined again."""

    def taken(self, choices: DataFrame) -> DataFrame:
        return choices.selectExpr(*self.columns, f"{self.key} AS key")


# One side of a join: its names and an infinite iterator of key refinements, one per pass.
JoinSide = tuple[DataFrame, Iterator[KeyRefinement]]


def match_within_two_edits(
    wanted: DataFrame, listed: DataFrame, max_block_size: int = CROWDED, short: int = 0
) -> DataFrame:
    """Return all pairs of distinct ``form`` values within edit distance 2, as wanted, listed, distance.

    If either has fewer than ``short`` characters, only one edit is allowed, and two characters must stay unchanged.

    Each listed name is split into three segments. Two edits affect at most two, so one appears unchanged
    in the wanted name, offset by any insertions or deletions. That segment is the blocking key, and each
    wanted name needs about ten lookups. Hot keys are refined by splitting the remaining text the same way.

    Splitting into thirds skips a few characters. Names whose key is still hot are therefore split into four
    segments by exact length, two of which are unchanged. This takes four times as many lookups.
    """
    gaps = _enumerate_gap_choices()
    initial_columns = ("form", "0L AS key", "string(NULL) AS rest", "int(NULL) AS span")
    # A substitution flips at most two bits, an insertion or deletion one. This prunes most false positives.
    prefilter = f"bit_count(fingerprint ^ listed_fingerprint) + abs(size - listed_size) <= {2 * MAX_EDITS}"
    # levenshtein returns -1 above its threshold. Map that to threshold + 1.
    distance = f"pmod(levenshtein(form, listed_form, {MAX_EDITS}), {MAX_EDITS + 2})"
    max_distance = f"IF(least(size, listed_size) >= {short:d}, {MAX_EDITS}, int(greatest(size, listed_size) > 2))"
    pairs = _join_on_blocking_keys(
        (wanted.selectExpr(*initial_columns), _edit_distance_keys((-1, 0, 1), gaps)),
        (
            listed.selectExpr(*initial_columns),
            _edit_distance_keys((0,), [g for g in gaps if g[4:] == (0, 0)]),
        ),
        f"{prefilter} AND {distance} <= {max_distance}",
        max_block_size,
    )
    return pairs.selectExpr(
        "*", f"levenshtein(wanted, listed, {MAX_EDITS}) AS distance"
    )


def match_by_trigrams(
    forms: DataFrame, threshold: float, max_block_size: int = CROWDED
) -> DataFrame:
    """Return all pairs of distinct ``form`` values with a trigram Jaccard similarity of at least ``threshold``.

    Each trigram set is sorted by ascending frequency. Similar sets differ in few trigrams, so their
    first shared trigrams appear early in both (prefix filtering; Xiao et al., 2008). The blocking
    key is one of these prefix trigrams, extended with more if the key is hot. Comparing 64-bit
    fingerprints of the sets prunes nearly all false positives (Sandes et al., 2017).
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    num, denom = Fraction(str(threshold)).as_integer_ratio()
    trigrams = checkpoint(repartition_for_fanout(forms, "form")).selectExpr(
        "form", f"explode({_trigrams('form')}) AS gram"
    )
    trigram_sets = checkpoint(
        trigrams.join(broadcast_if_small(trigrams.groupBy("gram").count()), "gram")
        .groupBy("form")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(count, gram))).gram, '') AS rest"
            ),
            expr("count(*) AS size"),
            expr("bit_xor(shiftleft(1L, hash(gram))) AS fingerprint"),
        )
    )

    # The larger set of each pair is the probe side. These are the minimum overlaps required for a match.
    larger_overlap = f"({num} * size + {denom - 1}) div {denom}"
    smaller_overlap = f"({2 * num} * size + {num + denom - 1}) div {num + denom}"
    # Seed keys with the order of magnitude of the smaller set's size, so very long names get their own blocks.
    larger = trigram_sets.selectExpr(
        "*",
        f"explode(sequence(floor(log(8, {larger_overlap})), floor(log(8, size)))) AS key",
        f"int(size - {larger_overlap}) AS spare",
        "0 AS depth",
    )
    smaller = trigram_sets.selectExpr(
        "*",
        "floor(log(8, size)) AS key",
        f"int(size - {smaller_overlap}) AS spare",
        "0 AS depth",
    )
    min_difference = "bit_count(fingerprint ^ listed_fingerprint)"
    prefilter = f"""{denom + num} * {min_difference} <= {denom - num} * (size + listed_size)
        AND (listed_size < size OR listed_size = size AND listed_form < form)"""
    sides = (larger, repeat(_keys_by_next_trigram())), (
        smaller,
        repeat(_keys_by_next_trigram()),
    )
    pairs = _join_on_blocking_keys(*sides, prefilter, max_block_size)
    return (
        pairs.selectExpr(
            "least(wanted, listed) AS name_a", "greatest(wanted, listed) AS name_b"
        )
        .selectExpr(
            "*",
            f"inline(array(struct({_trigrams('name_a')} AS a, {_trigrams('name_b')} AS b)))",
        )
        .selectExpr(
            "name_a",
            "name_b",
            "size(array_intersect(a, b)) / size(array_union(a, b)) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )


def _join_on_blocking_keys(
    wanted_side: JoinSide, listed_side: JoinSide, condition: str, max_block_size: int
) -> DataFrame:
    """Return the distinct (``wanted``, ``listed``) pairs of forms that share a key and satisfy ``condition``.

    In ``condition``, the listed side's columns are prefixed with ``listed_``. Each side supplies its own
    key refinements. Hot keys that can't be refined are salted with a ``tile`` column to spread their
    comparisons across tasks.
    """
    (wanted, wanted_refinements), (listed, listed_refinements) = (
        wanted_side,
        listed_side,
    )
    matches = []
    while True:
        wanted_refinement = next(wanted_refinements)
        listed_refinement = next(listed_refinements)
        wanted = wanted_refinement.choices(_colocate_similar_names(wanted))
        # Each pass reads the listed names four times. Checkpoint after the shuffle so that it runs only once.
        listed = listed_refinement.taken(
            listed_refinement.choices(checkpoint(_colocate_similar_names(listed)))
        )
        (index_size,) = listed.selectExpr(
            f"coalesce(sum(octet_length(form) + {INDEX_ROW_BYTES}), 0)"
        ).first()
        hot_keys = (
            listed.groupBy("key", "can_refine")
            .count()
            .filter(f"count > {max_block_size:d}")
        )
        hot_keys, hot_keys_size = measured(
            hot_keys.selectExpr(
                "key", "can_refine", f"int(count div {max_block_size:d}) AS tiles"
            )
        )
        hot_keys = with_join_hint(hot_keys, hot_keys_size)
        build_df = listed.withColumn("tile", lit(0))
        probe_df = wanted.withColumn("tile", lit(0))
        if hot_keys_size:
            listed = listed.join(hot_keys, ["key", "can_refine"], "left")
            build_df = listed.filter("tiles IS NULL OR NOT can_refine").selectExpr(
                "* EXCEPT (tiles)",
                "int(pmod(xxhash64(form), coalesce(tiles, 1))) AS tile",
            )
            salted_keys = hot_keys.filter("NOT can_refine").selectExpr(
                "key AS tiled_key", "tiles"
            )
            probe_df = wanted.join(
                salted_keys, expr(f"{wanted_refinement.key} = tiled_key"), "left"
            ).selectExpr(
                *wanted.columns, "explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile"
            )

        # Each key that needs refining is indexed as a single placeholder row with a null form.
        placeholders = hot_keys.filter("can_refine").selectExpr("key", "0 AS tile")
        index = union_all([build_df.drop("rest", "can_refine"), placeholders])
        index = _with_shuffle_hash_hint(
            index.toDF(*(f"listed_{name}" for name in index.columns)), index_size
        )
        join_condition = expr(
            f"{wanted_refinement.key} = listed_key AND tile = listed_tile"
        )
        joined = probe_df.join(index, join_condition).filter(
            f"listed_form IS NULL OR {condition}"
        )
        joined = materialize(
            joined.selectExpr(*wanted.columns, "listed_form AS listed")
        )
        matches.append(
            joined.filter("listed IS NOT NULL").selectExpr("form AS wanted", "listed")
        )
        if not hot_keys_size:
            return union_all(matches).distinct()
        wanted = wanted_refinement.taken(joined.filter("listed IS NULL"))
        listed = listed.filter("tiles IS NOT NULL AND can_refine").drop("tiles")


def _colocate_similar_names(names: DataFrame) -> DataFrame:
    """Repartition names and sort similar ones together, so their exploded rows compress well in a shuffle."""
    return repartition_for_fanout(names, "form").sortWithinPartitions(
        "key", F.length("form"), "form"
    )


def _with_shuffle_hash_hint(index: DataFrame, size: int) -> DataFrame:
    """Hint a shuffle hash join with partitions sized to fit a task, so the probe side neither sorts nor spills."""
    num_partitions = ceil(size / INDEX_BYTES_PER_TASK)
    if num_partitions > int(
        index.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        index = index.repartition(num_partitions, "listed_key", "listed_tile")
    return index.hint("shuffle_hash")


def _letter_parity_mask(form: str) -> str:
    """Build a bitmask expression for the letters that occur an odd number of times. Letters may share a bit."""
    letters = f"array_remove(split({form}, ''), '')"
    return f"aggregate({letters}, 0L, (odd, letter) -> odd ^ shiftleft(1L, ascii(letter) % 32))"


def _edit_distance_keys(
    shifts: tuple[int, ...], gaps: list[tuple[int, ...]]
) -> Iterator[KeyRefinement]:
    """Return one side's key refinements: first by thirds, then around gaps within the same length bucket."""
    return chain(
        repeat(_keys_by_third(shifts), PASSES_BY_THIRDS),
        [
            _keys_around_gaps(
                gaps, _NAME, "own_length - grown BETWEEN span AND span + 2"
            )
        ],
        repeat(_keys_around_gaps(gaps, _NAME)),
    )


def _keys_by_third(shifts: tuple[int, ...]) -> KeyRefinement:
    """Extend the key with a third of ``rest``, or of the whole form if ``rest`` is null.

    Listed strings of ``span`` to ``span + 2`` characters are split identically, so one lookup covers three lengths.
    The first third is anchored at the start and the last at the end, so edits elsewhere don't shift them.
    The middle third is needed only if both of those contain an edit, in which case its offset is one of ``shifts``.
    """
    text = "coalesce(rest, form)"
    width = "int((span + third) div 3)"
    min_span, max_span = (
        f"int((size + {MAX_EDITS * shift}) div 3) * 3"
        for shift in (min(shifts), max(shifts))
    )
    choice_structs = ", ".join(
        f"struct{choice}" for choice in [(0, 0), *product([1], shifts), (2, 0)]
    )
    start = f"CASE third WHEN 0 THEN 0 WHEN 1 THEN int(span div 3) + shift ELSE own_length - {width} END"

    def explode_choices(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(
                "form", "key", "rest", "span", f"length({text}) AS own_length"
            )
            .selectExpr(
                "*",
                "length(form) AS size",
                f"{_letter_parity_mask('form')} AS fingerprint",
            )
            .withColumn(
                "span",
                expr(
                    f"explode(sequence(coalesce(span, {min_span}), coalesce(span, {max_span}), 3))"
                ),
            )
            .selectExpr("*", f"inline(array({choice_structs})) AS (third, shift)")
            # A string too short to split yields only an empty first segment.
            .filter("third = 0 OR span >= 3")
            # The edit after the middle segment changes the length by at most one character.
            .filter("third != 1 OR own_length - shift BETWEEN span - 1 AND span + 3")
            .selectExpr("key", "rest", "span", "third", f"{start} AS start", *_NAME)
        )

    return KeyRefinement(
        explode_choices,
        f"xxhash64(key, span, third, substr({text}, start + 1, {width}))",
        [
            *_NAME,
            f"concat(substr({text}, 1, start), substr({text}, start + {width} + 1)) AS rest",
            f"span - {width} AS span",
            "true AS can_refine",
        ],
    )


def _enumerate_gap_choices() -> list[tuple[int, ...]]:
    """List the placements of two edits, as the segment boundaries of two gaps and each gap's length change."""
    choices = []
    for first, second in combinations(range(PIECES), 2):
        if second == first + 1:
            end = second + 1
            choices += [
                (first, end, end, end, delta, 0)
                for delta in range(-MAX_EDITS, MAX_EDITS + 1)
            ]
        else:
            choices += [
                (first, first + 1, second, second + 1, *deltas)
                for deltas in product((-1, 0, 1), repeat=2)
            ]
    return choices


def _keys_around_gaps(
    gaps: list[tuple[int, ...]],
    kept: tuple[str, ...] = ("form",),
    length_filter: str = "grown = coalesce(growth, grown)",
) -> KeyRefinement:
    """Extend the key with the text outside two gaps in ``rest``, or in the whole form if ``rest`` is null.

    The ``cut`` column packs the gap choice and the expected length of the listed text into one integer.
    The first key fixes the length difference between the two names (``growth``), and later keys must match it.
    ``length_filter`` restricts the length change (``grown``), and the ``kept`` columns are passed through.
    """
    # Pack each field into three bits. Lookups and divisions would generate code too large for the JVM to compile.
    packed = [
        sum(value + MAX_EDITS << 3 * i for i, value in enumerate(gap)) for gap in gaps
    ]
    a, b, c, d, delta_1, delta_2 = (
        f"((shiftright(cut, {3 * i}) & 7) - {MAX_EDITS})" for i in range(6)
    )
    text = "coalesce(rest, form)"
    length = "shiftright(cut, 18)"
    boundary = f"shiftright({length} * {{}}, {PIECE_BITS})".format
    start_1 = f"int({boundary(a)})"
    end_1 = f"int({boundary(b)} + {delta_1})"
    start_2 = f"int({boundary(c)} + {delta_1})"
    end_2 = f"int({boundary(d)} + {delta_1} + {delta_2})"

    def slice_text(start: str, end: str) -> str:
        return f"substr(substr({text}, 1, {end}), {start} + 1)"

    def explode_choices(df: DataFrame) -> DataFrame:
        choice_structs = ", ".join(
            f"struct({choice}, {sum(gap[4:])})" for choice, gap in zip(packed, gaps)
        )
        return (
            df.selectExpr("*", f"coalesce(length({text}), 0L) AS own_length")
            .selectExpr("*", f"inline(array({choice_structs})) AS (choice, grown)")
            .filter(f"{length_filter} AND grown <= own_length")
            .transform(
                with_costly_column,
                "cut",
                expr("shiftleft(own_length - grown, 18) | choice"),
            )
            .filter(f"{start_1} <= {end_1} AND {start_2} <= {end_2}")
            .select("key", "rest", "cut", *kept)
        )

    key_segments = f"substr({text}, 1, {start_1}), {slice_text(end_1, start_2)}, substr({text}, {end_2} + 1)"
    return KeyRefinement(
        explode_choices,
        f"xxhash64(key, {length}, {a}, {d}, {key_segments})",
        [
            *kept,
            f"concat({slice_text(start_1, end_1)}, {slice_text(start_2, end_2)}) AS rest",
            f"{delta_1} + {delta_2} AS growth",
            f"{end_1} - {start_1} + {end_2} - {start_2} > {MAX_EDITS} AS can_refine",
        ],
    )


def _keys_by_next_trigram() -> KeyRefinement:
    """Extend the key with each candidate for the next shared trigram, skipping at most ``spare`` trigrams."""
    skip_expr = (
        "explode(sequence(0, least(spare, int(length(rest) div 3) - 1))) AS skipped"
    )
    return KeyRefinement(
        lambda df: df.filter("rest != ''")
        .drop("can_refine")
        .selectExpr("*", skip_expr),
        "xxhash64(key, substr(rest, 3 * skipped + 1, 3))",
        [
            *("form", "size", "fingerprint"),
            "substr(rest, 3 * skipped + 4) AS rest",
            "spare - skipped AS spare",
            "depth + 1 AS depth",
            f"depth + 1 < {MAX_KEY_TRIGRAMS} AND length(rest) div 3 - 1 > spare AS can_refine",
        ],
    )


def _trigrams(form: str) -> str:
    return f"array_distinct(regexp_extract_all({form}, '(?s)(?=(...)).', 1))"
