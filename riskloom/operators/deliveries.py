"""Parse CSV files with headers into typed borrower records and rejected lines, and infer their schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.csv_text import (
    split_csv_fields,
    is_blank,
    is_index_name,
    is_missing_text,
    split_numeric_fields,
    parse_number,
)
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.layout import evaluate_once
from riskloom.schemas.credit import (
    HEADER_LINE,
    RAW_LAYER_SCHEMA,
    RECORD_SCHEMA,
    REJECTED_LINES_SCHEMA,
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's fields into the record schema by position. Malformed lines never fail the job.

    Headers and blank lines are skipped. ``reason`` is null for a valid line, ``field_count`` for an unclosed
    quote or the wrong number of fields, and ``bad_value`` when a field is neither missing nor a finite number
    of its type. ``column_name`` identifies the first such field. Only invalid lines retain ``line_text``.
    """
    fields = {name: F.get("fields", index) for index, name in enumerate(RECORD_SCHEMA)}
    typed = evaluate_once(
        _split_record_fields(lines),
        **{
            name: parse_number(fields[name], RECORD_SCHEMA[name])
            for name in RECORD_SCHEMA
        }
    )
    first_invalid_column = F.coalesce(
        *(
            F.when(finite_or_null(F.col(name)).isNull() & ~is_missing_text(field), name)
            for name, field in fields.items()
        )
    )
    has_expected_field_count = F.array_size("fields").eqNullSafe(len(RECORD_SCHEMA))
    validated = evaluate_once(
        typed, column_name=F.when(has_expected_field_count, first_invalid_column)
    )
    reason = F.when(~has_expected_field_count, "field_count").when(
        F.col("column_name").isNotNull(), "bad_value"
    )
    error_columns = {
        "reason": reason,
        "line_text": F.when(reason.isNotNull(), F.col("line_text")),
    }
    return validated.withColumns(error_columns).drop("fields")


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records with their lineage columns and delivery time."""
    return parsed.filter(F.col("reason").isNull()).select(*RAW_LAYER_SCHEMA)


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed parsing, with their original text and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECTED_LINES_SCHEMA)


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer each file's schema and column statistics from its header and all its values. Index columns are dropped.

    Only lines with the same field count as the header count as records. Values are aggregated per field count
    before joining to the header, so the join size does not grow with a file's row count.
    """
    field = F.col("field")
    cells = _split_record_fields(lines).select(
        "file_name",
        F.array_size("fields").alias("width"),
        F.posexplode("fields").alias("place", "field"),
    )
    cells = cells.withColumns(
        {
            "integer": parse_number(field, "bigint"),
            "number": parse_number(field, "double"),
        }
    )
    column_stats = cells.groupBy("file_name", "width", "place").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_missing_text(field)).alias("n_null"),
        F.count("integer").alias("n_integers"),
        F.count(finite_or_null(F.col("number"))).alias("n_numbers"),
        F.max("number").alias("greatest"),
    )

    n_values = F.nullif(F.col("n_rows") - F.col("n_null"), F.lit(0))
    is_numeric = F.col("n_numbers") == n_values
    data_type = (
        F.when(F.col("n_integers") == n_values, "bigint")
        .when(is_numeric, "double")
        .otherwise("string")
    )
    columns = _parse_header_columns(lines).join(
        column_stats, ["file_name", "width", "place"], "left"
    )
    return columns.select(
        "file_name",
        "position",
        "column_name",
        data_type.alias("data_type"),
        F.zeroifnull("n_rows").alias("n_rows"),
        F.zeroifnull("n_null").alias("n_null"),
        F.when(is_numeric, F.col("greatest")).alias("max_value"),
    )


def _split_record_fields(lines: DataFrame) -> DataFrame:
    records = lines.filter(
        (F.col("line_no") != HEADER_LINE) & ~is_blank(F.col("line_text"))
    )
    return evaluate_once(records, fields=split_numeric_fields(F.col("line_text")))


def _parse_header_columns(lines: DataFrame) -> DataFrame:
    """Return each header's non-index columns, with their field offset (``place``) and report order (``position``)."""
    names = split_csv_fields(F.regexp_replace("line_text", r"^\x{FEFF}", ""))
    headers = lines.filter(F.col("line_no") == HEADER_LINE).select(
        "file_name", names.alias("names")
    )
    header_columns = F.transform(
        "names",
        lambda name, index: F.struct(name.alias("column_name"), index.alias("place")),
    )
    data_columns = F.filter(
        header_columns, lambda column: ~is_index_name(column["column_name"])
    )
    return headers.select(
        "file_name", F.array_size("names").alias("width"), F.posexplode(data_columns)
    ).select("file_name", "width", (F.col("pos") + 1).alias("position"), "col.*")
