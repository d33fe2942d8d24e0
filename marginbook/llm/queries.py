"""Queries that run the operators on a corpus folder with production settings. Each returns one row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.llm import (
    bpe,
    licenses,
    mixing,
    near_duplicates,
    quality,
    sharding,
    token_files,
    toxicity,
)
from marginbook.llm.columns import text_or_empty
from marginbook.llm.url_filter import ALLOW, BLOCK, apply_url_rules, site_rule
from marginbook.sources.inputs import table_path
from marginbook.sources.workspace import resolve_output_folder

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

END_OF_DOCUMENT_ID = 1
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SITE_RULES = (
    site_rule(BLOCK, "net", "/"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
)
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def token_file_digests(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's start offset, token count and checksum."""
    output_uri = resolve_output_folder(spark, location, "tokens").uri
    token_files.write_token_files(
        read_corpus(spark, folder), output_uri, END_OF_DOCUMENT_ID
    )
    stored = token_files.read_token_files(spark, output_uri, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_balanced_shards(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the corpus as shards of near-equal byte size and read back each document's position and checksum.

    Rows are sorted by text hash and then id, so identical texts are adjacent but cannot overfill a shard.
    """
    text = text_or_empty("text")
    size = F.octet_length(text) + ROW_OVERHEAD_BYTES
    sharded = sharding.assign_shards(
        read_corpus(spark, folder), SHARDS, [F.xxhash64(text), "doc_id"], size
    )
    stored = sharding.write_shards(
        sharded, resolve_output_folder(spark, location, "shards").uri
    )
    return stored.select(
        "doc_id",
        "size",
        *alias_columns(text_crc32=F.crc32(text), law=F.lit("bytes")),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses mentioned in each document and their match positions."""
    return licenses.scan_licenses(read_corpus(spark, folder)).select(
        "doc_id", "licenses", "matches"
    )


def held_out() -> Column:
    """Return a predicate selecting the third of the documents whose labels are held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out set."""
    return toxicity.train(
        read_corpus(spark, folder),
        read_corpus(spark, folder, "labels").filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out of training."""
    scored = toxicity.score(read_corpus(spark, folder), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether the site rules allow or block each page. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_corpus(spark, folder, "pages").select("page_id", "url"), SITE_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, its source's target and its assigned shards."""
    summary = mixing.plan_mix(read_corpus(spark, folder), MIX_CONFIG).accounts()
    return summary.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "shards"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using 5-word shingles and a 0.8 Jaccard threshold."""
    joined = near_duplicates.jaccard_join(
        read_corpus(spark, folder).select("doc_id", "text")
    )
    return joined.select("doc_id", "class_id", "n_links")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, how much source boilerplate was removed, and whether it is kept."""
    verdicts = quality.apply_quality_rules(read_corpus(spark, folder))
    return verdicts.select(
        "doc_id",
        *quality.QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    decoded = bpe.decode(bpe.encode(read_corpus(spark, folder)))
    return decoded.select(
        "doc_id",
        *alias_columns(
            n_tokens=F.size("ids").cast("bigint"),
            ids_sha256=F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
            decoded_sha256=F.sha2("decoded", 256),
        ),
    )
