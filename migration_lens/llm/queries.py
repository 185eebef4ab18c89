"""Queries that run each operator with production settings over its full input table in a corpus folder.

A corpus folder contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as
``<name>.parquet``. Queries write their files to a scratch folder on shared storage.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.llm import (
    fill_in_middle,
    pieces,
    ranked_pieces,
    sharding,
    token_store,
)
from migration_lens.llm.batches import batched_udf
from migration_lens.llm.chunks import resolve_tokenizer_path
from migration_lens.llm.decontamination import find_contamination
from migration_lens.llm.embedding_dedup import find_near_duplicates
from migration_lens.llm.filter_audit import audit_filter_orders, evaluate_filters
from migration_lens.llm.html_extraction import extract_main_text, fit_token_weights
from migration_lens.llm.jaccard_join import JaccardConfig, find_similarity_components
from migration_lens.llm.lexicon_learning import fit_toxicity_model
from migration_lens.llm.line_dedup import remove_boilerplate
from migration_lens.llm.quality import learn_quality, score_quality
from migration_lens.llm.storage import apply_low_footprint_settings
from migration_lens.llm.toxicity import REJECT_THRESHOLD, score_toxicity
from migration_lens.scratch import create_scratch_folder
from migration_lens.session import apply_defaults

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUALITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_defaults(spark)
    apply_low_footprint_settings(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for the training split. A quarter of the documents are held out for evaluation."""
    return read_corpus_table(spark, folder, "labels").filter(~_is_held_out())


def token_file_digest(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as ORC token files and return each document's start offset, token count and checksum."""

    def compute_checksums(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    store_path = create_scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir)
    token_store.write_tokens(
        read_corpus_table(spark, folder, "documents"),
        store_path,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    checksum = batched_udf(lambda: compute_checksums, "bigint", F.col("ids")).alias(
        "ids_crc32"
    )
    return token_store.read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def shard_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards and return each one's shard, slot, and new shard if one shard were added."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    sharded_docs = sharding.write_shards(
        docs, f"{create_scratch_folder(spark)}/shards", NUM_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode(docs, model_path, verified="round_trip").selectExpr(
        "doc_id",
        "piece_ids",
        "bigint(coalesce(array_size(piece_ids), 0)) AS n_pieces",
        "round_trip",
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and digest of the matched items."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, folder, "benchmark"), width=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 over four-word shingles."""
    return find_similarity_components(
        read_corpus_table(spark, folder, "documents"),
        JaccardConfig(width=4, threshold=0.85),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate links and component at a cosine threshold of 0.98 within its label."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "embeddings"), min_cosine=0.98
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by four or more sources from every document. One copy of a duplicated text is kept."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "source"
    )
    return remove_boilerplate(docs).select("doc_id", "text", "n_removed")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a lexicon from the training labels, and score every document with it."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return _apply_threshold(
        score_toxicity(
            docs, fit_toxicity_model(docs, read_training_labels(spark, folder))
        ),
        REJECT_THRESHOLD,
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Learn token weights from pages with article markup, and extract the main text of every page."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_token_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the quality classifier to the training labels, and score every document with it."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return _apply_threshold(
        score_quality(docs, learn_quality(docs, read_training_labels(spark, folder))),
        QUALITY_THRESHOLD,
    )


def middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the example and the reconstructed text."""
    return fill_in_middle.compute_round_trip_digests(
        read_corpus_table(spark, folder, "documents")
    )


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return ranked_pieces.encode(
        docs, resolve_tokenizer_path(RANK_FILE, tokenizer_dir), decoded="decoded"
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what each of the five cleaning filters removes at each step of every filter ordering."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang"
    )
    return audit_filter_orders(
        evaluate_filters(docs), read_corpus_table(spark, folder, "labels")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _apply_threshold(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
