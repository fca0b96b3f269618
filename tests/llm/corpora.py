"""Helpers for building small test corpora from synthetic words."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": "int64", "text": "string", "lang": "string"})
SYLLABLES = {
    "north": "ka ri mo tu se na ho vi lu pe ki ta".split(),
    "south": "bé zo ña gu dra ez llo ci qua os fé ja".split(),
}


def generate_text(seed, num_words, language="north"):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents(spark, records):
    """Create a DataFrame of up to three partitions from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(3)


def make_table(spark, records, **column_types):
    records = [dict(zip(column_types, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(1)


def read_sample_table(source_dir, name):
    return pq.read_table(Path(source_dir, f"{name}.parquet"))


def query_documents(documents, sql):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return pa.table(connection.sql(sql))


def words_of(text):
    return [word.decode() for word in (text or "").encode().split()]


def levenshtein(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right, 1):
            substitution_cost = prev_row[j - 1] + (left_char != right_char)
            curr_row.append(min(curr_row[-1] + 1, prev_row[j] + 1, substitution_cost))
        prev_row = curr_row
    return prev_row[-1]
