"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import random
import re
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from watchlist_spark.functions.sql import to_columns
from watchlist_spark.llm.arrays import sizes_to_offsets
from watchlist_spark.llm.corpus import select_texts

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"

# Common key encodings: hex, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)

# Common words in source code identifiers, which a prose corpus may not contain.
PROGRAM_WORDS = """
    abstract access account adapter address application argument array async attribute authentication backup base
    buffer build button cache callback change check class client code column command common component config
    connection content context controller count create current data database date default delete development display
    document download element error event exception execute export factory field file filter find format function get
    global group handler header helper http image implementation import index information initialize input instance
    interface internal item java json key language layout length library link list listener load local log main
    manager map max message method min model module name network new node null number object option output package
    page parameter parse password path pool position private process production project property provider proxy
    public query queue read register remove render repository request resource response result return row search
    security select server service session set settings size source src start state static status storage stream
    string system table task template test text thread time timeout token type update url user util validate value
    version view width window work wrapper write
""".split()

# Symbol 0 represents a string boundary or any character outside KEY_CHARACTERS.
_ALPHABET_SIZE = len(KEY_CHARACTERS) + 1
_BYTE_TO_SYMBOL = bytes(KEY_CHARACTERS.find(chr(byte)) + 1 for byte in range(256))

# Smoothing weight: the pseudo-counts added to each context from the next lower-order model.
_BACKOFF_WEIGHT = 30


class RandomnessModel:
    """Second-order Markov models of random and ordinary strings, stored as log-probability ratios."""

    def __init__(self, ordinary_trigrams: np.ndarray, random_trigrams: np.ndarray):
        self._log_ratios = np.log(
            _conditional_probabilities(random_trigrams)
            / _conditional_probabilities(ordinary_trigrams)
        ).astype(np.float32)

    def log_ratios(self, candidates: list[bytes]) -> np.ndarray:
        """Return the random-to-ordinary log-likelihood ratio, in nats, of each non-empty string."""
        symbols = np.frombuffer(
            b"  ".join([b"", *candidates]).translate(_BYTE_TO_SYMBOL), np.uint8
        )
        char_scores = np.where(
            symbols[2:] > 0,
            self._log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]],
            0,
        )
        return np.add.reduceat(
            char_scores,
            sizes_to_offsets([len(candidate) + 2 for candidate in candidates])[:-1],
            dtype=float,
        )


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both models on the ``sample`` column and its ``is_random`` label, ignoring rows where either is null.

    Trigrams are counted in Spark, so the driver collects at most 2 * 67**3 counts regardless of input size.
    """
    padded_df = samples.dropna(subset=["sample", "is_random"]).filter("sample != ''")
    padded_df = padded_df.selectExpr(
        "is_random",
        f"'  ' || regexp_replace(sample, '[^{KEY_CHARACTERS}]', ' ') AS padded",
    )
    trigram_expr = "explode(transform(sequence(1, length(padded) - 2), place -> substr(padded, place, 3))) AS trigram"
    count_table = (
        padded_df.selectExpr("int(is_random) AS label", trigram_expr)
        .groupBy("label", "trigram")
        .count()
        .toArrow()
    )
    symbols = np.frombuffer(
        "".join(count_table["trigram"].to_numpy()).encode().translate(_BYTE_TO_SYMBOL),
        np.uint8,
    )
    counts = np.zeros((2, _ALPHABET_SIZE, _ALPHABET_SIZE, _ALPHABET_SIZE))
    counts[count_table["label"].to_numpy(), *symbols.reshape(-1, 3).T] = count_table[
        "count"
    ].to_numpy()
    return RandomnessModel(*counts)


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 2000, samples_per_class: int = 20_000
) -> DataFrame:
    """Generate synthetic samples for ``train`` from the ``max_documents`` documents with the lowest ID hashes.

    Ordinary samples are numbers and identifiers in common naming styles, built from those documents' words,
    ``PROGRAM_WORDS`` and abbreviations. Random samples are drawn from ``KEY_ALPHABETS``. Sampling is seeded
    by doc_id.
    """
    texts = select_texts(docs)
    lowest_hashes_df = (
        texts.selectExpr("xxhash64(doc_id) AS lot").orderBy("lot").limit(max_documents)
    )
    doc_count, max_hash = lowest_hashes_df.agg(
        *to_columns("count(*)", "max(lot)")
    ).first()
    draw_samples = partial(_draw_samples, -(-samples_per_class // max(doc_count, 1)))
    return texts.filter(xxhash64("doc_id") <= lit(max_hash)).mapInArrow(
        draw_samples, "sample string, is_random boolean"
    )


def _conditional_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Return P(character | previous two), smoothed with the bigram, unigram and uniform distributions."""
    probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        probs = (counts + _BACKOFF_WEIGHT * probs) / (
            counts.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
        )
    return probs


def _draw_samples(
    pairs_per_document: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        samples = []
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            rng = random.Random(doc_id)
            doc_words = re.findall(r"\b[A-Z]?[a-z]{2,40}\b", text) or PROGRAM_WORDS
            for _ in range(pairs_per_document):
                samples.append(
                    _random_identifier(rng, rng.choice([doc_words, PROGRAM_WORDS]))
                )
                samples.append(
                    "".join(
                        rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 40))
                    )
                )
        yield pa.record_batch(
            {"sample": samples, "is_random": [False, True] * (len(samples) // 2)}
        )


def _random_identifier(rng: random.Random, words: list[str]) -> str:
    if rng.random() < 0.05:
        return rng.choice("-/_").join(
            str(rng.getrandbits(rng.randint(4, 64))) for _ in range(2)
        )
    parts = [word.lower() for word in rng.choices(words, k=rng.randint(2, 5))]
    if rng.random() < 0.3:
        abbreviation = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 4)))
        parts.insert(rng.randint(0, len(parts)), abbreviation)
    if rng.random() < 0.25:
        number = rng.choice(["", "", "v"]) + str(rng.getrandbits(rng.randint(2, 12)))
        parts.insert(rng.randint(1, len(parts)), number)
    case = rng.choice([str.lower, str.lower, str.upper, str.capitalize, str.capitalize])
    name = rng.choice(["", "", "_", "_", "-", "/"]).join(map(case, parts))
    if case is str.capitalize and rng.random() < 0.5:
        name = name[0].lower() + name[1:]
    return rng.choices(["{}", "_{}", "__{}__", "--{}", "/{}/"], [16, 1, 1, 1, 1])[
        0
    ].format(name)
