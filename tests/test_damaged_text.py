"""Fuzz tests comparing the CSV and JSON parsers with pure Python references on randomly corrupted synthetic input."""

import json
import math
import random
import re

from riskloom.operators.deliveries import parse_lines
from riskloom.operators.requests import parse_bodies
from riskloom.schemas.credit import LINES_SCHEMA, RECORD_SCHEMA
from riskloom.schemas.service import DECLARED_FIELDS
from tests.edge_cases import HEADER, make_request_body, make_csv_file_rows, csv_line
from tests.support import make_df, records

DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
INTEGER_BITS = {"int": 32, "bigint": 64}


def generate_corrupted_texts(originals, fragments, count=20_000):
    rng = random.Random(5)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            position = rng.choice(
                [rng.randint(0, len(text)), rng.randint(0, len(text)), len(text)]
            )
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.choice([0, 0, 1, 3]) :]
            )
        yield text


def parse_number(text, data_type="double"):
    if not DECIMAL_PATTERN.fullmatch(text):
        return None
    if data_type == "double":
        return float(text) if math.isfinite(float(text)) else None
    limit = 2 ** (INTEGER_BITS[data_type] - 1)
    return (
        int(text)
        if text.lstrip("+-").isdigit() and -limit <= int(text) < limit
        else None
    )


def parse_csv_line(line):
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    if in_quotes or len(fields) != len(RECORD_SCHEMA):
        return "field_count"
    raw_values = {
        name: re.sub(r'^"(.*)"$', r"\1", field.strip()).strip()
        for name, field in zip(RECORD_SCHEMA, fields)
    }
    values = {
        name: parse_number(text, RECORD_SCHEMA[name])
        for name, text in raw_values.items()
    }
    return next(
        (
            name
            for name in RECORD_SCHEMA
            if values[name] is None and raw_values[name] not in ("", "NA")
        ),
        values,
    )


def parse_request_body(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    raw_values = (payload.get(field) for field in DECLARED_FIELDS)
    return [
        parse_number(value.strip()) if isinstance(value, str) else None
        for value in raw_values
    ]


def test_parse_lines_matches_reference_on_corrupted_csv(spark):
    originals = [
        csv_line(17),
        csv_line(2**31, monthlyincome="NA"),
        '"' + csv_line(5).replace(",", '","') + '"',
    ]
    texts = list(
        generate_corrupted_texts(
            originals, [*'",.+-eENAdf 0\t\ré', "", '""', "NA", "e400", "9" * 10, '","']
        )
    )
    lines_df = make_df(
        spark,
        [
            list(line.values())
            for line in make_csv_file_rows("f.csv", 0, [HEADER, *texts])
        ],
        **LINES_SCHEMA,
    )
    for text, row in zip(
        texts, records(parse_lines(lines_df).orderBy("line_no")), strict=True
    ):
        assert (
            row["column_name"]
            or row["reason"]
            or {name: row[name] for name in RECORD_SCHEMA}
        ) == parse_csv_line(text), text


def test_parse_bodies_matches_reference_on_corrupted_json(spark):
    originals = [
        make_request_body(),
        make_request_body(Tenure="7", Note={"a": [1, "}"]}),
        '{"Tenure":1}',
        '{"Tenure":{"a":"b"},"x":null}',
        "{}",
    ]
    fragments = [
        *"{}[]\",:.+-e0 \n\t\\'é\0",
        "",
        "null",
        "true",
        "NaN",
        "e400",
        ',"Tenure":2',
        '"x":',
        "\\u00",
        "{}",
    ]
    texts = list(generate_corrupted_texts(originals, fragments))
    requests_df = make_df(
        spark, enumerate(texts), request_id="bigint", body_text="string"
    )
    for text, row in zip(
        texts, records(parse_bodies(requests_df).orderBy("request_id")), strict=True
    ):
        values = [row[field.lower()] for field in DECLARED_FIELDS]
        assert (values if row["is_object"] else None) == parse_request_body(text), text
