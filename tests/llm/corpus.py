"""Small test corpora. All texts, names and addresses are synthetic."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from riskloom.sources.inputs import get_input_path
from tests.support import make_df

LONG_DOC_WORD_COUNT = 120_000

# Possible input column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    *(
        "id",
        "doc",
        "plan",
        "copy",
        "text_hash",
        "root",
        "count",
        "n",
        "size",
        "label",
        "priority",
        "prediction",
    ),
    *(
        "words",
        "_values",
        "shingles",
        "passage",
        "candidates",
        "sha1",
        "payload",
        "url_key",
        "part",
        "side",
        "a.b",
    ),
]


def generate_text(seed, n_words, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(spark, texts):
    return make_df(spark, enumerate(texts), doc_id="bigint", text="string")


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "x", "en", "books"),
    (5, "1234 ?! \x00", "en", "books"),
    (6, "Straße İstanbul ΣΟΦΟΣ é ́a b 漢字 🙂 <|endoftext|> it's", "de", "Ünï"),
    (7, generate_text(7, 40), "en", "web"),
    (7, generate_text(7, 40), "en", "web"),
    (7, generate_text(70, 30), "fr", "web"),
    (8, generate_text(7, 40), "en", "books"),
    (None, generate_text(9, 25), "en", "web"),
    (None, None, None, None),
    (-(2**63), generate_text(10, 25), "en", "web"),
    (2**63 - 1, generate_text(11, LONG_DOC_WORD_COUNT), "en", "books"),
    (12, "y" * 200_000, "en", "web"),
]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_documents(spark, extra_rows=()):
    df = make_df(
        spark,
        [*EDGE_CASE_DOCUMENTS, *extra_rows],
        doc_id="bigint",
        text="string",
        lang="string",
        source="string",
    )
    return with_conflicting_columns(df.repartition(3))


def nulls_first(row):
    return [(value is not None, value) for value in row]


def containment(passage, text, shingle_size=5):
    """Return the fraction of the passage's distinct shingles that appear in the text."""
    passage_words, text_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (passage, text)
    )
    shingle_size = min(shingle_size, len(passage_words))
    passage_shingles, text_shingles = (
        set(zip(*(words[offset:] for offset in range(shingle_size))))
        for words in (passage_words, text_words)
    )
    return (
        len(passage_shingles & text_shingles) / len(passage_shingles)
        if passage_shingles
        else 0.0
    )


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(get_input_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()
