"""Corpus pipeline: language filtering, deduplication, decontamination and tokenisation.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last preserve the input columns, regardless of their names, and every stage accepts
an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from fareloom.llm.corpus import stored
from fareloom.llm.decontamination import drop_contaminated, find_leaks
from fareloom.llm.language_id import filter_by_language_score, train_language_model
from fareloom.llm.line_dedup import strip_duplicate_lines
from fareloom.llm.sentence_pieces import encode_documents
from fareloom.llm.simhash import drop_near_duplicates
from fareloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop texts that match no language.

    Null texts and texts with no letters are dropped. A null ``lang`` is allowed and left as null.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line; drop documents left with no words.

    Lines shorter than 15 characters require an exact match. Null or empty texts and rows with a
    null id pass through unchanged. Duplicate rows produce identical results.
    """
    return strip_duplicate_lines(docs, max_edits=2)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, linked at a Hamming distance of at most 3.

    Duplicate rows collapse to one row. All null texts and texts with no words also collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that quote or paraphrase a ``benchmark`` item. Null texts are kept.

    Items with no text, or fewer than eight words including the answer, are skipped with a warning.
    """
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with SHA-256 digests of the ids and the decoded text.

    A null text produces no tokens.
    """
    decoded_sha256 = sha2("decoded", 256).alias("decoded_sha256")
    return encode_documents(docs).select(
        "doc_id", "n_tokens", "ids_sha256", decoded_sha256, "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
