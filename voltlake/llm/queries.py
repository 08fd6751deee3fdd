"""Queries that run the corpus operators on a directory of tables with production settings.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and
``benchmark`` (``item_id``, ``text``). Tokenizer files are read from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from voltlake.llm.decontamination import PASSAGE_WORDS, find_contamination
from voltlake.llm.jaccard import jaccard_components
from voltlake.llm.line_dedup import dedup_lines
from voltlake.llm.packing import tokenize_and_chunk, pack_chunks
from voltlake.llm.quality import score_quality
from voltlake.llm.sharding import assign_shards, shard_for_key
from voltlake.llm.token_counts import token_count
from voltlake.llm.toxicity import fit_toxicity_model
from voltlake.sources.tables import read_table

THRESHOLD = 0.7
N_SHARDS = 8
TOKEN_LIMIT = 4096
END_ID = 1

# DuckDB equivalent of ``near_duplicate_components``. Compares all document pairs that share a shingle.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _format_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A quarter is ``held_out`` from training to evaluate the classifier."""
    held_out = _in_fold(2, 4)
    labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    return _format_predictions(
        score_quality(read_table(spark, data_dir, "documents"), labels), held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third is ``held_out`` from training to evaluate the classifier."""
    held_out = _in_fold(1, 3)
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _format_predictions(
        docs.select("doc_id", model.score("text").alias("score")), held_out
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an eight-shard manifest: each document's size, checksum, shard, slot, and shard after resharding to nine."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(_text_bytes()).cast("long") + 1).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(manifest, "doc_id", N_SHARDS, identity=["doc_id"])
    return sharded_df.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), N_SHARDS + 1)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, or long passages from them, along with the match positions."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, passage_words=PASSAGE_WORDS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 2,048-token sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        docs, _tokenizer_path("word_bpe_49k.json", tokenizer_dir), END_ID
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the chunk manifest."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 4,096-token context window."""
    n_tokens = token_count(
        "text", _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        octet_length(_text_bytes()).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed, plus the number removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
