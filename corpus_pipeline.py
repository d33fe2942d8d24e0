"""Corpus preprocessing pipeline: quality and toxicity filtering, deduplication, source mixing and BPE encoding.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last
return exactly the `documents` columns. See each stage's operator for how it handles nulls, empty texts, duplicate
rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.llm import bpe, mixing, near_duplicates, quality, toxicity
from marginbook.llm.queries import MIX_CONFIG, read_corpus, toxicity_model
from marginbook.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip per-source boilerplate from the rest."""
    filtered_df = quality.apply_quality_rules(docs).filter("kept")
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("cleaned_text")).otherwise(
        F.col("n_chars")
    )
    return filtered_df.withColumns(
        {"text": F.col("cleaned_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled texts."""
    scored_df = toxicity.score(docs, toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. An upsampled document gets one row per copy."""
    return (
        mixing.plan_mix(docs.select(*DOCUMENT_COLUMNS), MIX_CONFIG)
        .documents()
        .select(*DOCUMENT_COLUMNS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mixed corpus as BPE token ids."""
    return bpe.encode(docs).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each output as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
