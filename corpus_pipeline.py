"""Clean and tokenize a document corpus: ``python corpus_pipeline.py <corpus folder> <output folder>``.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet, so losing an executor
recomputes at most part of one stage. All stages except the last preserve the schema of ``documents``, including
extra columns of any name. Every stage processes the full text and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens import build_session
from migration_lens.llm import pieces
from migration_lens.llm.chunks import resolve_tokenizer_path
from migration_lens.llm.decontamination import drop_contaminated
from migration_lens.llm.jaccard_join import JaccardConfig, drop_near_duplicates
from migration_lens.llm.lexicon_learning import fit_toxicity_model
from migration_lens.llm.line_dedup import BoilerplateConfig, remove_boilerplate
from migration_lens.llm.queries import (
    SENTENCEPIECE_FILE,
    read_corpus_table,
    read_training_labels,
)
from migration_lens.llm.storage import LowFootprintWorkspace
from migration_lens.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a lexicon fitted on the corpus's training labels.

    A score equal to the threshold counts as toxic. Null and empty texts are kept, and duplicate rows are
    treated identically.
    """
    model = fit_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return drop_toxic(docs, model)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that are left blank.

    A document copied by many sources is not boilerplate. Its near-duplicates are left intact for the next stage
    to deduplicate; among copies that differ more, the most complete one is left intact. ``n_chars`` is updated to
    match the new text. Texts that were already null or blank are kept, and duplicate rows are treated identically.
    """
    packed_df = docs.select(
        "doc_id",
        "text",
        "source",
        F.struct("*").withField("text", F.lit("")).alias("document"),
    )
    cleaned_df = remove_boilerplate(
        packed_df, BoilerplateConfig(spare_near_copies=True)
    )
    cleaned_df = cleaned_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(document.alias("document")).select("document.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest doc_id, per near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs, JaccardConfig(width=5, threshold=0.8))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, null items never match, and duplicate rows are treated identically.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``(doc_id, piece_ids, n_pieces)``.

    Null and empty texts produce no tokens.
    """
    texts_df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded_df = pieces.encode(texts_df, resolve_tokenizer_path(SENTENCEPIECE_FILE))
    return encoded_df.selectExpr(
        "doc_id", "piece_ids", "bigint(size(piece_ids)) AS n_pieces"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("sentencepiece", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents. The result is valid until the Spark application ends."""
    workspace = LowFootprintWorkspace(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.hold(stage(spark, docs, sf_dir))
        workspace.free(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
