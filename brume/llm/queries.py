"""The operators of this subpackage applied to a folder of tables, ``(spark, tables_dir)``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.llm import (filter_audit, fingerprints, importance_resampling, license_scans, ngram_join, packing,
                       quality_rules, secret_scans, sharding, simhash_join, source_mixing, token_counts, url_filters)
from brume.sources.tables import TableFolder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read("documents")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    return token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements of every document, the rules it fails, and whether the current policy keeps it."""
    ledger = quality_rules.quality_ledger(documents(spark, tables_dir))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.failed(quality_rules.BASE_POLICY).alias("base_failed"),
                         (~quality_rules.failed(quality_rules.CURRENT_POLICY)).alias("kept"), "n_lines", "failed_rules")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 40 (4 regions of 2 racks of 5), and among 41."""
    tree = sharding.even_tree(4, 2, 5)
    return sharding.assign_shards(documents(spark, tables_dir), tree, sharding.with_new_region(tree))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of documents that share at least 85 % of their four-word runs."""
    return ngram_join.link_documents(documents(spark, tables_dir), ngram_join.Similarity(words=4, percent=85))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document; the digest covers those of known forms."""
    found = secret_scans.find_secrets(documents(spark, tables_dir))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin([secret_scans.KINDS.index(k) for k in kinds]))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(secret_scans.span_list(of("assign", "access", "hex")), 256).alias("base_sha256"),
                        secret_scans.span_list(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy and with the next document."""
    return fingerprints.fingerprint_documents(documents(spark, tables_dir))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence statements and notices in all documents."""
    return license_scans.scan_licenses(documents(spark, tables_dir))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_filters.judge_pages(TableFolder(spark, tables_dir).read("pages"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's sampling probability for a smoother mixture, and whether the sample has it."""
    return source_mixing.mix_sources(documents(spark, tables_dir))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from every language, in every order in which they could run."""
    return filter_audit.audit_documents(documents(spark, tables_dir), TableFolder(spark, tables_dir).read("labels"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth that is drawn."""
    return importance_resampling.resample(documents(spark, tables_dir), TableFolder(spark, tables_dir).read("benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of documents whose fingerprints differ in at most 4 bits."""
    return simhash_join.group_documents(documents(spark, tables_dir))
