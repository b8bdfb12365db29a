"""Jobs that run each corpus operator with its default settings on a full table in a data directory.

The input tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and `benchmark` (item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    url_filters,
    warc,
)
from hearthlog.llm.language_model import TrigramModel
from hearthlog.llm.token_counts import count_tokens
from hearthlog.llm.token_shards import write_shards
from hearthlog.session import apply_session_defaults
from hearthlog.sources import scratch
from hearthlog.sources.files import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_session_defaults(spark).read.parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def token_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to searchable shards, then read them back and return per-document checksums."""
    return write_shards(
        read_table(spark, data_dir, "documents"),
        out_dir or scratch.new_scratch_path(spark),
    ).checksums()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page. Each row has either a `doc_id` or a `page_id`.

    The text model is trained on a sample of the documents. Their `lang` labels are used only for training.
    """
    docs = read_table(spark, data_dir, "documents")
    doc_features = language.extract_document_features(docs)
    page_features = language.extract_page_features(read_table(spark, data_dir, "pages"))
    features = doc_features.withColumn(
        "id", F.expr("struct(id AS doc_id, bigint(NULL) AS page_id)")
    ).union(
        page_features.withColumn(
            "id", F.expr("struct(bigint(NULL) AS doc_id, id AS page_id)")
        )
    )
    return language.identify_languages(features, TrigramModel.fit(docs)).select(
        "id.*", "language", "confidence", "kept"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document id."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training schedule the same size as the corpus, downsampling large sources and upsampling small ones."""
    return mixing.build_training_schedule(
        count_tokens(
            read_table(spark, data_dir, "documents"), carry=("doc_id", "source")
        )
    )


def page_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back, validate and return each record."""
    archive_dir = out_dir or scratch.new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir, payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base text statistics, its quality probability and whether it passes the filter."""
    scored_docs, _ = quality.score_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_docs.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def token_counts(
    spark: SparkSession, data_dir: str, context_length: int = 1024
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds `context_length` tokens."""
    return count_tokens(read_table(spark, data_dir, "documents")).withColumn(
        "over_limit", F.col("n_tokens") > context_length
    )


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and the SHA-256 of its remaining text."""
    deduped_docs = line_dedup.deduplicate_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduped_docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item id and the matching span."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching site rule."""
    return url_filters.classify_urls(read_table(spark, data_dir, "pages")).drop("glob")
