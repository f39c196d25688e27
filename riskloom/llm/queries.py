"""Queries that run each operator on its full input table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import find_leaks
from riskloom.llm.language import fit_language_model
from riskloom.llm.licenses import scan_licenses, standard_templates
from riskloom.llm.mixing import plan_mix, round_robin_weights
from riskloom.llm.quality import QualityModel, fit_quality_model
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.tokenizing import TextEncoder, tokenizer_path
from riskloom.llm.training import is_held_out
from riskloom.llm.warc import fetch_pages, write_archives
from riskloom.sources.inputs import get_input_path
from riskloom.sources.scratch import make_scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = round_robin_weights([5, 2, 1])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(get_input_path(data_dir, name))


def corpus_encoder() -> TextEncoder:
    """Return the tokenizer used by all corpus jobs."""
    return TextEncoder(tokenizer_path(TOKENIZER), by_word=True)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the held-out set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def export_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """Write token shards, then read them back and return each document's offset, token count and checksum."""
    write_token_files(docs, folder, corpus_encoder(), END_OF_DOCUMENT_ID)
    stored_tokens = read_token_files(docs.sparkSession, folder, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the 20% held-out set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_quality_model(spark, data_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and return their offsets, token counts and checksums from the files."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), make_scratch_folder(spark)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with round-robin source weights 5, 2 and 1."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the standard license notices that each document contains."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), standard_templates(spark)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document contains."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then fetch each by URL and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    folder = make_scratch_folder(spark)
    write_archives(pages, folder, captured_at=datetime.now(UTC))
    return fetch_pages(pages, folder, with_payload=False).drop("url", "refers_to_url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans, using a model trained without the 20% held-out set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    predictions = fit_language_model(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )
