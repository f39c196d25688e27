"""DuckDB reference queries for ``ingest``."""

from riskloom.plans.common_sql import DECIMAL_PATTERN
from riskloom.schemas.credit import RECORD_SCHEMA

_RECORD_COLUMNS = ", ".join(RECORD_SCHEMA)


def _parse_number_sql(text_expr: str, data_type: str) -> str:
    pattern = DECIMAL_PATTERN if data_type == "double" else "[+-]?[0-9]+"
    cast_expr = f"try_cast({text_expr} AS {data_type})"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


_TYPED_FIELDS = ", ".join(
    f"{_parse_number_sql(f'fields[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(RECORD_SCHEMA.items(), 1)
)
_FIRST_INVALID_FIELD = " ".join(
    f"WHEN {name} IS NULL AND fields[{position}] NOT IN ('', 'NA') THEN '{name}'"
    for position, name in enumerate(RECORD_SCHEMA, 1)
)

LINE_FIELDS_CTE = r"""
    line_fields AS (
        SELECT *, CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 0 THEN list_transform(
            regexp_extract_all(
                if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',',
                '(("[^"]*"|[^,"])*),', 1),
            lambda field: regexp_replace(regexp_replace(field, '^\s*"(.*)"\s*$', '\1'), '^\s+|\s+$', '', 'g')
        ) END AS fields
        FROM credit_csv_lines
        WHERE regexp_matches(line_text, '\S')
    )"""

PARSED_LINES_CTE = f"""{LINE_FIELDS_CTE},
    typed AS (
        SELECT *, coalesce(len(fields) = 12, false) AS complete, {_TYPED_FIELDS} FROM line_fields WHERE line_no <> 1
    ),
    parsed AS (SELECT *, CASE WHEN NOT complete THEN NULL {_FIRST_INVALID_FIELD} END AS column_name FROM typed),
    records AS (
        SELECT file_name, line_no, delivered_at, {_RECORD_COLUMNS} FROM parsed WHERE complete AND column_name IS NULL
    )"""

LOADED_RECORDS = f"WITH {PARSED_LINES_CTE} SELECT {_RECORD_COLUMNS} FROM records"

LATEST_RECORDS = f"""
    WITH {PARSED_LINES_CTE}
    SELECT * REPLACE (delivered_at AT TIME ZONE 'UTC' AS delivered_at) FROM records
    QUALIFY id IS NULL
        OR row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
"""

REJECTED_LINES = f"""
    WITH {PARSED_LINES_CTE}
    SELECT file_name, line_no, if(complete, 'bad_value', 'field_count') AS reason, column_name, line_text
    FROM parsed WHERE NOT complete OR column_name IS NOT NULL
"""

INFERRED_COLUMNS = f"""
    WITH {LINE_FIELDS_CTE},
    cells AS (
        SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS place, unnest(fields) AS cell
        FROM line_fields
    ),
    header AS (
        SELECT file_name, width, place, replace(cell, '""', '"') AS column_name,
               CAST(row_number() OVER (PARTITION BY file_name ORDER BY place) AS INT) AS position
        FROM cells WHERE line_no = 1 AND cell <> '' AND lower(cell) NOT LIKE 'unnamed%'
    ),
    kinds AS (
        SELECT *, CASE WHEN cell IN ('', 'NA') THEN NULL
                       WHEN {_parse_number_sql("cell", "bigint")} IS NOT NULL THEN 'bigint'
                       WHEN {_parse_number_sql("cell", "double")} IS NOT NULL THEN 'double'
                       ELSE 'string' END AS kind
        FROM cells WHERE line_no <> 1
    )
    SELECT file_name, position, column_name, coalesce(max(kind), 'string') AS data_type,
           count(cell) AS n_rows, count(cell) - count(kind) AS n_null,
           CASE WHEN max(kind) <> 'string' THEN max(try_cast(cell AS DOUBLE)) END AS max_value
    FROM header LEFT JOIN kinds USING (file_name, width, place)
    GROUP BY file_name, position, column_name
"""
