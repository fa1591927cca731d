"""Queries that run each corpus operator on a full table with its production settings.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. Vocabularies are loaded from ``TOKENIZER_DIR``.
Large outputs are reported as digests, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
)

from loanlake.llm import (
    contamination,
    html_text,
    licenses,
    minhash,
    pieces,
    secret_scan,
    toxicity,
    url_filter,
)
from loanlake.llm.corpus import read_table, get_tokenizer_path
from loanlake.llm.secret_examples import build_synthetic_findings
from loanlake.llm.token_store import TokenStore
from loanlake.sources.storage import new_temp_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2
URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    store = TokenStore(spark, new_temp_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_VOCABULARY),
        END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a tree model trained on the crawl's URLs."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge(
        pages, URL_RULES, url_filter.train(url_filter.label_by_host_words(pages))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    scored = toxicity.score_documents(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and decode it again."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and where the three base phrases match."""
    return licenses.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(licenses.distinct_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count and the kind, span and score of its secrets, without their values."""
    summary = secret_scan.summarise_findings(
        read_table(spark, data_dir, "documents"),
        secret_scan.train(build_synthetic_findings(spark)),
    )
    secret_count = size("secrets").cast("long").alias("n_secrets")
    return summary.select(
        "doc_id", "n_candidates", secret_count, to_json("secrets").alias("secrets")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    extracted = html_text.extract_page_texts(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and report which items match."""
    index = contamination.build_temp_index(read_table(spark, data_dir, "documents"))
    return contamination.compute_overlap(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 25% held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each row's SentencePiece ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    return pieces.encode(
        docs, get_tokenizer_path(PIECE_VOCABULARY), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
