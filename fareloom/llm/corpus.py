"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from fareloom.operators.joins import broadcast_if_small
from fareloom.session import temporary_settings
from fareloom.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The text hash distinguishes rows that share an id. Rows that match on both are the same document.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize text for all operators: replace invalid UTF-8 and map null to an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key_columns() -> list[Column]:
    """Return the expressions that compute the ``DOCUMENT_KEY`` columns."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(*document_key_columns(), sanitize_text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_document_key(
    documents: DataFrame, keys_df: DataFrame, keep: bool
) -> DataFrame:
    """Semi-join (if ``keep``) or anti-join ``documents`` to ``keys_df`` on ``DOCUMENT_KEY``.

    ``keys_df`` should be materialized. The documents are shuffled only if its measured size is too
    large to broadcast. The join is null-safe, and the returned rows are unchanged.
    """
    aliases = [unique_column_name(documents, f"listed_{name}") for name in DOCUMENT_KEY]
    conditions = [
        column.eqNullSafe(col(name))
        for column, name in zip(document_key_columns(), aliases)
    ]
    lookup_df = broadcast_if_small(keys_df.select(*DOCUMENT_KEY).toDF(*aliases))
    return documents.join(lookup_df, conditions, "left_semi" if keep else "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage with zstd compression and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, compression="zstd")


def join_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    join_keys: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join an aggregate back to a DataFrame whose join keys may be skewed.

    Adaptive query execution splits skewed partitions only if both join sides read directly from a
    shuffle, so the aggregate must be materialized first.
    """
    return df.join(stored(aggregate_df), join_keys, how)
