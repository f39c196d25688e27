"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve the
``documents`` schema. Null text is treated as empty, other columns pass through unchanged, and empty input yields
empty output. Tie-breaking and duplicate handling are defined by the operator that each stage calls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import decontaminate
from riskloom.llm.mixing import mix_sources
from riskloom.llm.queries import (
    SOURCE_WEIGHTS,
    export_tokens,
    train_quality_model,
    read_table,
)
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.session import build_session
from riskloom.sources.scratch import make_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Keep all if there are none."""
    return train_quality_model(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears zero to three times with its original id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids to shards and return each row's location, length and checksum, read back from the shards."""
    return export_tokens(docs, folder or make_scratch_folder(spark))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, shard_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    Shards are written to ``shard_folder``, or by default to a scratch directory that lasts until the application ends.
    """
    *transform_stages, (_, export_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = make_scratch_folder(spark)
    for name, stage in transform_stages:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return export_stage(spark, docs, sf_dir, shard_folder)


def main() -> None:
    """Run the pipeline from the command line and show the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="holds the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token shards"
    )
    args = parser.parse_args()
    manifest_df = run(build_session("riskloom corpus"), args.data_dir, args.output)
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
