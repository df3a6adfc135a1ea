"""Queries that run each operator on a full dataset table with production settings.

The dataset folder contains ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``.
Tokenizers load from ``tokenizers``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.exact import ExactDeduplicator
from kerbside.llm.lines import remove_repeated_lines
from kerbside.llm.packing import pack_sequences
from kerbside.llm.piece_codec import round_trip
from kerbside.llm.pieces import load_vocabulary
from kerbside.llm.quality import QualityModel, fit_quality_model
from kerbside.llm.simhash import near_duplicate_groups
from kerbside.llm.substrings import remove_repeated_passages
from kerbside.llm.token_counts import count_tokens
from kerbside.llm.token_pieces import tokenize_and_chunk
from kerbside.llm.urls import apply_url_rules
from kerbside.sources.tables import Dataset, literal_df

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Each rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Hold out 20% of the documents; their labels are never used for training.
_HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 5 <=> 0"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from ``folder`` using its stored schema."""
    return spark.read.parquet(Dataset(spark, folder).path(name))


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train the classifier on ``docs`` with the labels in ``folder``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_quality_model(docs, labels.filter(~F.expr(_HOLDOUT_CONDITION)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = _read_texts(spark, folder)
    classified = train_quality_model(docs, folder).classify(docs)
    return classified.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of its deduplicated text."""
    whitespace_pattern = r"[ \t-\r]{2,}|[\t-\r]"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    space_count_sql = "octet_length(kept) - octet_length(replace(kept, ' '))"
    return (
        remove_repeated_passages(_read_texts(spark, folder))
        .withColumn("kept", normalized_text)
        .selectExpr(
            "doc_id",
            f"n_removed + IF(kept = '', 0, {space_count_sql} + 1) AS n_words",
            "n_removed",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and return each text and its removed line count."""
    return remove_repeated_lines(_read_texts(spark, folder)).select(
        "doc_id", "n_removed", "text"
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    result = round_trip(
        "text", load_vocabulary(_resolve_tokenizer_path(tokenizers, PIECE_MODEL))
    )
    return (
        _read_texts(spark, folder)
        .withColumn("coded", result)
        .selectExpr(
            "doc_id",
            "CAST(size(coded.ids) AS BIGINT) AS n_tokens",
            "coded.ids",
            "sha2(coded.decoded, 256) AS decoded_sha256",
            "coded.decoded = coalesce(text, '') AS lossless",
        )
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count, and the length and score of its Viterbi segmentation."""
    counts = count_tokens(
        "text", load_vocabulary(_resolve_tokenizer_path(tokenizers, PIECE_MODEL))
    )
    return (
        _read_texts(spark, folder)
        .select("doc_id", counts.alias("n"))
        .select("doc_id", "n.*")
    )


def build_packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each chunk's placement in 2048-token sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        docs, _resolve_tokenizer_path(tokenizers, PACKING_TOKENIZER)
    )
    return pack_sequences(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sequence_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(_read_texts(spark, folder), tokenizers)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_read_texts(spark, folder)).withColumn(
        "fingerprint", fingerprint_hex
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path and verdict under ``URL_RULES``. Unmatched pages are allowed."""
    rules = literal_df(
        spark, dict.fromkeys(("host", "path", "verdict"), "string"), URL_RULES
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def exact_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    deduplicator = ExactDeduplicator(
        spark, Dataset(spark, folder).path("documents"), root
    )
    return deduplicator.catch_up().withColumnRenamed("digest", "text_sha256")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder).select("doc_id", "text")


def _resolve_tokenizer_path(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)
