"""Queries that run each corpus operator on a folder of tables with production settings.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Models exclude a fixed fraction of ids from training and flag those
rows as ``held_out``, so that accuracy can be evaluated on the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
)

from fareloom.llm.decontamination import find_leaks, flag_contaminated
from fareloom.llm.language_id import identify_languages, train_language_model
from fareloom.llm.line_dedup import dedupe_lines
from fareloom.llm.quality_classifier import score_quality, train_quality_model
from fareloom.llm.quality_rules import apply_quality_rules
from fareloom.llm.sentence_pieces import encode_documents
from fareloom.llm.simhash import simhash_components
from fareloom.llm.substring_dedup import remove_repeated_passages
from fareloom.llm.toxicity import score_toxicity, train_toxicity_model
from fareloom.llm.warc_derivatives import build_derivatives, read_archives
from fareloom.sources.tables import Source, read_table
from fareloom.storage import join_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's text counts and whether it passes its language's calibrated rules."""
    results = apply_quality_rules(
        _read_documents(spark, source), read_table(spark, source, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = [
        concat_ws(",", "broken_rules").alias("broken_rules"),
        "false_rejection_bound",
    ]
    return results.select("doc_id", *count_cols, "base_failed", "kept", *reason_cols)


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Remove repeated 20-word passages and return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(_read_documents(spark, source), window=20)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents that quote or paraphrase a benchmark item, and identify the item."""
    documents = _read_documents(spark, source)
    benchmark = read_table(spark, source, "benchmark")
    return flag_contaminated(documents, find_leaks(documents, benchmark))


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and group (Hamming distance <= 3)."""
    groups = simhash_components(
        _read_documents(spark, source), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus.

    Lines shorter than 15 characters only match exactly.
    """
    return dedupe_lines(_read_documents(spark, source), max_edits=2)


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's probability of being labelled good, training on 80% of the ids."""
    documents = _read_documents(spark, source)
    labels = read_table(spark, source, "labels")
    held_out = _in_fold(0, of=5)
    model = train_quality_model(documents, labels.filter(~held_out))
    return _select_predictions(
        score_quality(documents, model), held_out, QUALITY_THRESHOLD
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, training on 75% of the ids."""
    documents = _read_documents(spark, source)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select("doc_id", _held_out_flag(held_out), "lang_pred", "score")


def archive_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Build a metadata record and a plain-text record per response in the folder's WARC files."""
    return build_derivatives(
        read_archives(spark, join_path(folder, "*.{warc,warc.gz}"))
    )


def token_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_documents(_read_documents(spark, source))
    decoded_digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", "ids_sha256", decoded_digest)


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's toxicity, training on 80% of the ids."""
    documents = _read_documents(spark, source)
    labels = read_table(spark, source, "labels")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(documents, labels.filter(~held_out))
    return _select_predictions(
        score_toxicity(documents, model), held_out, TOXICITY_THRESHOLD
    )


def _read_documents(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``.

    A null id gives null, so its row is neither used for training nor flagged as held out.
    """
    return crc32(col("doc_id").cast("string")) % of == fold


def _held_out_flag(held_out: Column) -> Column:
    return coalesce(held_out, lit(False)).alias("held_out")


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _held_out_flag(held_out), "score", predicted)
