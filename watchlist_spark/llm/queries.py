"""Predefined queries that run the corpus operators over a directory of Parquet tables.

Each applies one operator to a whole table, and reports texts and token ids as checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from watchlist_spark.functions.sql import is_in
from watchlist_spark.llm import bpe
from watchlist_spark.llm.corpus import read_corpus_table, read_documents
from watchlist_spark.llm.licence_templates import BASE_TEMPLATES
from watchlist_spark.llm.licences import find_licences
from watchlist_spark.llm.neighbours import nearest_neighbours
from watchlist_spark.llm.packing import chunk_documents, pack_chunks
from watchlist_spark.llm.quality import evaluate_quality
from watchlist_spark.llm.randomness import generate_labelled_samples, train
from watchlist_spark.llm.secret_scan import SECRET_PATTERNS, SecretScanner, find_secrets
from watchlist_spark.llm.simhash import cluster_near_duplicates
from watchlist_spark.llm.substrings import remove_repeats_with_counts
from watchlist_spark.llm.token_store import read_token_store, write_token_store
from watchlist_spark.llm.tokens import get_vocabulary_path
from watchlist_spark.llm.url_filter import classify_urls, build_url_rules
from watchlist_spark.storage import scratch_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``. The counts and ``base_sha256`` cover known patterns only."""
    docs = read_documents(spark, data_dir)
    format_spans_sql = "array_join(transform({}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')".format
    return find_secrets(
        docs, SecretScanner(train(generate_labelled_samples(docs)))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind, *_ in SECRET_PATTERNS
        ),
        f"""sha2({format_spans_sql("filter(findings, found -> found.kind != 'random')")}, 256) AS base_sha256""",
        f"{format_spans_sql('findings')} AS spans",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk when packed into sequences of 2,048 tokens."""
    return packing_layout(read_documents(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents using end token id 0, and report each chunk's token ids as a checksum."""
    chunks = chunk_documents(
        docs, get_vocabulary_path(TOKENIZER), end_id=0, capacity=2048
    )
    return pack_chunks(
        chunks.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        ),
        capacity=2048,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether its host is blocked, and whether it is kept."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_rate", "host_blocked"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store using end token id 2, then read them back."""
    path = scratch_path(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        get_vocabulary_path(TOKENIZER),
        end_id=2,
    )
    return read_token_store(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles, and its cluster at a maximum Hamming distance of four."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in an earlier document, and report word counts and a checksum of the remaining words."""
    normalized_text = r"trim(regexp_replace(text, '\\s{2,}|[\\x09-\\x0D]', ' '))"
    deduplicated = remove_repeats_with_counts(
        read_documents(spark, data_dir), min_words=13
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report checksums of the token ids and the decoded bytes."""
    ranks_path = get_vocabulary_path(RANKS)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), ranks_path), ranks_path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and best score. The ``base`` columns cover the three licence family phrases."""
    is_base = is_in("match.label", (template.label for template in BASE_TEMPLATES))
    licence_matches = find_licences(read_documents(spark, data_dir))
    return licence_matches.selectExpr(
        "*", f"filter(matches, match -> {is_base}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL by rule, falling back to its host's reputation.

    A page takes the labels of the document whose id ends its URL path, and is bad if that document is
    toxic or low quality. All other pages are unlabelled.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_id_expr = "try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)(?:/|[.]html)?(?:[?#]|$)') AS bigint) AS doc_id"
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS is_bad"
    )
    labelled_urls = pages.selectExpr("url", doc_id_expr).join(labels, "doc_id")
    return classify_urls(
        pages, labelled_urls, build_url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)
    )
