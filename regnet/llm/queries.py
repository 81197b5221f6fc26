"""The operators on the tables of a corpus folder: ``(spark, data_dir) -> DataFrame``.

A corpus folder holds ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text), and for the vector searches ``embeddings`` (vec_id, embedding), as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnet.llm import (
    decontamination,
    html_text,
    line_dedup,
    metric_search,
    near_duplicates,
    quality_rules,
    ranked_search,
    secret_scan,
    source_mixing,
    token_counts,
    url_filters,
    web_archives,
    whitening,
)
from regnet.sinks.writers import default_run_dir

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
URL_RULES = (
    url_filters.UrlRule("net", "/", "block"),
    url_filters.UrlRule("example.net", "/en/", "allow"),
    url_filters.UrlRule("example.com", "/de/", "block"),
    url_filters.UrlRule("org", "/fr/", "allow"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document; ``vocabulary`` is a sentence-piece model file,
    by default the one in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(table(spark, data_dir, "documents"), token_counts.read_pieces(path))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    mix = source_mixing.mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.size("finishes")).alias("taken"), "source")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document, on shingles of four words."""
    groups = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules on each document."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    leaks = decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return leaks.drop("text_key")


def deduplicated_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as archives, store each payload once, and list the records read back."""
    folder = default_run_dir(spark, "archives")
    web_archives.archive_pages(table(spark, data_dir, "pages"), f"{folder}/captured")
    web_archives.deduplicate_archives(spark, f"{folder}/captured", f"{folder}/deduplicated")
    records = web_archives.read_archives(spark, f"{folder}/deduplicated", payloads=False)
    return records.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"), "refers_to")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with lines that repeat earlier ones taken out."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each page."""
    return html_text.extract_main_text(table(spark, data_dir, "pages"))


def page_url_verdicts(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """The verdict on each page's URL, by the rules and a classifier fitted on
    ``labelled(url, blocked)``."""
    return url_filters.judge_urls(table(spark, data_dir, "pages"), URL_RULES, url_filters.train(labelled))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the basic kinds, a digest of their positions, and
    all spans."""
    def of_kind(rule: secret_scan.SecretRule):
        return F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long")

    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return secret_scan.scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", of_kind(secret_scan.ASSIGNED).alias("n_assign"),
        of_kind(secret_scan.ACCESS_KEY).alias("n_access"), of_kind(secret_scan.HEX).alias("n_hex"),
        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return ranked_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth id, the 10 other vectors with the highest inner product."""
    embeddings = table(spark, data_dir, "embeddings")
    return metric_search.top_products(embeddings, embeddings.filter("vec_id % 100 = 0"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the eight directions of greatest variance, in standard deviations."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))
