"""Prepare training labels and draw a sample of labelled texts that fits in a single process."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, when, xxhash64

from fareloom.llm.corpus import DOCUMENT_KEY, select_keyed_texts, stored

LABELS = (0, 1)


@dataclass(frozen=True)
class LabelledSample:
    texts: pa.Array
    labels: np.ndarray
    available: np.ndarray
    """Number of eligible documents per label before sampling."""


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents whose ``label_col`` is 0 or 1, but not both."""
    label = col(label_col).cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(*LABELS))
        .groupBy("doc_id")
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .filter(col("label").isNotNull())
    )


def sample_by_label(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> LabelledSample:
    """Sample untruncated texts, up to ``max_rows`` and ``max_bytes`` per label.

    Rows are selected by hash, so the sample does not depend on input order or partitioning.
    """
    texts = select_keyed_texts(documents)
    candidates = stored(
        texts.select(*DOCUMENT_KEY, octet_length("text").alias("bytes"))
        .filter(col("bytes") <= max_bytes)
        .join(get_consistent_labels(labels, label_col), "doc_id")
        .distinct()
    )
    sort_keys = [xxhash64(*DOCUMENT_KEY), *DOCUMENT_KEY]
    negatives, positives = (
        candidates.filter(col("label") == label).orderBy(*sort_keys).limit(max_rows)
        for label in LABELS
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy(*sort_keys)
    )
    sampled_keys = (
        negatives.union(positives)
        .withColumn("bytes", cumulative_bytes)
        .filter(col("bytes") <= max_bytes)
    )
    sample = texts.join(broadcast(sampled_keys), DOCUMENT_KEY).distinct().toArrow()
    sample = sample.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    label_counts = dict(candidates.groupBy("label").count().collect())
    return LabelledSample(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        np.array([label_counts.get(label, 0) for label in LABELS]),
    )
