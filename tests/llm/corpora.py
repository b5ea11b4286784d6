"""Small test corpora. All texts, keys and addresses are synthetic."""

import random
from collections import defaultdict

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.operators.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    bucket component_id content_hash cut document findings fingerprint host ids kept length matches measures n_words
    offset path piece place rank repeats row rule scan score start verdict
""".split()


def generate_text(seed: int, word_count: int) -> str:
    """Generate ``word_count`` words of text that passes the quality rules and is unique to the seed."""
    rng = random.Random(seed)
    syllables = (
        "an ble con der en for ing la ment or pre ri sta ter tion ul ver".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )


def documents(spark: SparkSession, texts, source: str | None = "site") -> DataFrame:
    """Build a DataFrame from a dict of texts by id, or from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (*record, source)[:3]
        for record in (texts.items() if isinstance(texts, dict) else texts)
    ]
    rows = [
        (doc_id, text, None, host, None if text is None else len(text))
        for doc_id, text, host in records
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_contiguous_packing(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


_PASSAGE = generate_text(100, 60)

EDGE_CASE_TEXTS = {
    -(2**63): f"{generate_text(1, 30)} {_PASSAGE}",
    -5: None,
    0: "",
    1: " \t\r\n\x0b\x0c ",
    2: "one",
    3: "Two  WORDS",
    4: "two words\n",
    5: f"  {_PASSAGE}\n\n{generate_text(2, 25)}\t",
    6: generate_text(3, 200),
    7: generate_text(3, 200),
    8: generate_text(3, 200).upper(),
    9: f"{generate_text(3, 200)} tail",
    10: "İstanbul ÉCOLE straße ſecret=abcdefgh to\u212aen=abcdefgh "
    "漢字\u3000かな \u00a0 \u2003x \x85 \x1c y\x00z 🙂🙂 e\u0301",
    11: "it's they'll   we've\n\n\n 'd 123 4.5e6 <|endoftext|> \r\n !!! ",
    12: "same line\nsame line\nsame line\r\n \n \nsame line\n" + "a b c d e f g h " * 3,
    13: "é🙂 PassWord = 'hunter22' api_key:12345 apikey\":\""
    + "0123456789abcdef" * 2
    + '" token=token = abcdefgh',
    14: "AKIA"
    + "EXAMPLE0" * 2
    + " AKIASHORT "
    + "f" * 23
    + " "
    + "e" * 24
    + "AKIA"
    + "TESTONLY" * 3,
    15: "CC-BY cc cc by by; ALL RIGHTS\nRESERVED. general_public*license écc by all rights",
    16: "reserved. " + generate_text(4, 19),
    17: "word " * 3000,
    18: "x" * 20_000 + " " * 3000 + "7" * 3000,
    19: f"{generate_text(5, 40_000)} {_PASSAGE} secret: last-words All rights reserved",
    2**63 - 1: " ".join(_PASSAGE.split()[:13]),
    20: " ".join(_PASSAGE.split()[5:17]),
}

# Fragments that tokenizers split differently: whitespace variants, apostrophes, digits, marks and repeated characters.
_FRAGMENTS = [
    *"   \n\t\r\x1c\x85\xa0\u1680\u2003\u3000'sa1é\u0301漢🙂!—\0",
    "'ll",
    "the",
    "aaaa",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(_FRAGMENTS), max_size=14).map(
    "".join
)
