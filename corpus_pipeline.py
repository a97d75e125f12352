"""From raw documents to packed training sequences, in five stages.

Each stage takes all that its predecessor kept and returns the columns of
``documents``; the last returns the packed pieces. Between stages the documents
are written as Parquet, so each stage can be rerun alone.

All stages take empty tables, null ids and columns of any name. What each does
with null or empty texts and repeated rows is said at the stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.llm import ngram_join, packing, quality_rules, queries, secret_scans, source_mixing
from brume.llm.staging import Staging


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the current quality policy. Null and empty texts don't; repeated rows pass or fail together."""
    return quality_rules.keep_good(docs)


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``kept``; a null id matches a null id."""
    ids = kept.select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept"]), "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares at least 80 % of its five-word runs.

    Of repeated rows, one stays. Texts without words are like no other and all stay.
    """
    return ngram_join.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` counted anew. Null texts stay null, with a null count."""
    return secret_scans.with_length(secret_scans.mask_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of four fifths of the words, in which small sources, languages and topics have more weight.

    Texts without words stay. Rows with one id stay if any of them does.
    """
    return _only(docs, source_mixing.mix_sources(docs).where("kept"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces, packed into sequences of 4,096 tokens. A null or empty text is one end token; repeated rows are packed each."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    staging = Staging(spark, "corpus-pipeline")
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, sf_dir))
    return docs
