"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``quality`` labels for a subset
of them; ``benchmark`` holds test items; ``embeddings``, ``pages`` and ``conversations`` hold
vectors, raw web pages and chat turns. Models are fitted on a training split of the documents, and
the rest are flagged ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from clickmill.llm import embedding_dedup, simhash
from clickmill.llm.class_ngrams import fit_class_model, score_texts
from clickmill.llm.decontamination import with_contamination
from clickmill.llm.html_extraction import extract_main_text
from clickmill.llm.language import fit_language_model, with_language
from clickmill.llm.licenses import with_licenses
from clickmill.llm.packing import split_documents, pack_pieces
from clickmill.llm.quality import fit_quality_model, with_quality
from clickmill.llm.quotations import conversations, thread_messages
from clickmill.sources.tables import RowCost, read_table

TABLE_KEYS = {
    "documents": ["doc_id"],
    "embeddings": ["vec_id"],
    "pages": ["page_id"],
    "conversations": ["conv_id", "turn"],
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, partitioned across cores even if it is a single small file."""
    return read_table(spark, data_dir, name, TABLE_KEYS[name], RowCost.HEAVY)


def held_out(n_folds: int, fold: int) -> Column:
    """Flag rows where ``crc32(string(doc_id)) % n_folds == fold``; null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, connected component and keep flag."""
    return embedding_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under class bigrams and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_class_model(docs.filter(~held_out(10, 0)))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    counts = ("n_tokens", "n_known", train_tokens)
    scores = ("base_score", "score", "perplexity")
    return score_texts(docs, model).select("doc_id", held_out(10, 0), *counts, *scores)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its component (Hamming distance <= 2)."""
    clustered = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language and its probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(4, 2)))
    return with_language(docs, model).select(
        "doc_id", held_out(4, 2), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing its host's template and other boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return checksummed_packing(read_corpus_table(spark, data_dir, "documents"))


def checksummed_packing(docs: DataFrame) -> DataFrame:
    """Split and pack documents, replacing each piece's token ids with their CRC-32 checksum."""
    return pack_pieces(
        split_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format chat turns as reply-ordered threads with quoted text removed."""
    return conversations(
        thread_messages(read_corpus_table(spark, data_dir, "conversations"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match, its span and all detected licences."""
    docs = with_licenses(read_corpus_table(spark, data_dir, "documents"))
    best = get("matches", 0)
    return docs.select(
        "doc_id",
        "license",
        "dice",
        best["start"].alias("match_start"),
        best["end"].alias("match_end"),
        size("matches").cast("bigint").alias("n_matches"),
        array_join(array_sort(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag scores of at least 0.3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    )
    return with_quality(docs, model).select(
        "doc_id", held_out(5, 0), "score", "predicted"
    )
