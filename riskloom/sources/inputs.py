"""Batch and streaming readers for Parquet inputs. Each input table is stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskloom.schemas import Schema, credit, to_ddl, service
from riskloom.sources import files

INPUT_SCHEMAS = {
    "credit_raw": credit.RECORD_SCHEMA,
    "credit_csv_lines": credit.LINES_SCHEMA,
    "credit_applications": credit.APPLICATIONS_SCHEMA,
    "bureau_scores": credit.BUREAU_SCORES_SCHEMA,
    "customer_features": service.PROFILES_SCHEMA,
    "predict_requests": service.REQUESTS_SCHEMA,
    "batch_requests": service.BATCHES_SCHEMA,
    "inference_timings": service.TIMINGS_SCHEMA,
    "model_terms": service.MODEL_TERMS_SCHEMA,
}


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read external Parquet data with a declared schema, raising ``ValueError`` if any columns are missing.

    Spark reads missing columns as null, so without this check a wrong path would silently return rows of nulls.
    """
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    if missing_columns := [name for name in schema if name not in actual_columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data folder with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        get_input_path(data_dir, name)
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a file stream reader, overriding Spark's default of skipping files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def watch_parquet_folder(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(folder)
    )


def with_source_position(df: DataFrame, path: str) -> DataFrame:
    """Add a file and row number key to a direct Parquet scan. It is relative to ``path``, so it survives a move."""
    depth = files.get_absolute_path(df.sparkSession, path).rstrip("/").count("/")
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}", ""
    )
    return df.withColumns(
        {"file_name": relative_path, "line_no": F.col("_metadata.row_index") + 1}
    )
