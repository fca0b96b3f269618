"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

The rules tighten together along a ladder that is fixed before any label is seen, so every labelled
document can serve as holdout. In each stratum, such as a language, a rung is certified if the exact
binomial upper bound on its false rejections is within the allowed share. Rungs are nested, which
makes testing them in order a fixed-sequence test; the error chance is divided among the strata
(Bonferroni). The guarantee therefore holds for all certified rungs of all strata at once, and the
one that separates the labels best can be chosen freely. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from fareloom.llm.binomial import upper_confidence_bound
from fareloom.llm.corpus import document_key_columns, stored
from fareloom.llm.labelled import get_consistent_labels
from fareloom.llm.text_counts import text_counts
from fareloom.operators.joins import join_back

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
THRESHOLD_STEPS = 50


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``count`` per ``unit`` passes a cutoff between two limits."""

    name: str
    count: str
    unit: str
    laxest: float
    strictest: float

    def cutoff(self, rung: Column) -> Column:
        return self.laxest + (self.strictest - self.laxest) * rung / THRESHOLD_STEPS

    def first_rejecting_rung(self) -> Column:
        """From 0 to ``RUNGS``, or one more if even the strictest cutoff lets the text pass."""
        ratio = col(self.count) / greatest(col(self.unit), lit(1))
        rung = (
            floor(
                (ratio - self.laxest) / (self.strictest - self.laxest) * THRESHOLD_STEPS
            )
            + 1
        )
        return least(greatest(rung, lit(0)), lit(THRESHOLD_STEPS + 1)).cast("int")


RULES = (
    Rule("symbols", "n_symbols", "n_words", laxest=1.0, strictest=0.02),
    Rule("capitals", "n_capitals", "word_chars", laxest=0.9, strictest=0.1),
    Rule("digits", "n_digits", "word_chars", laxest=0.9, strictest=0.3),
    Rule("repeated_lines", "n_dup_lines", "n_words", laxest=0.5, strictest=0.05),
    Rule("long_words", "word_chars", "n_words", laxest=30.0, strictest=8.0),
    Rule("short_words", "word_chars", "n_words", laxest=1.0, strictest=3.5),
)


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    error_chance: float = 0.05,
) -> DataFrame:
    """Judge every row of ``documents``, with cutoffs calibrated on ``labels`` (doc_id, quality).

    Returns ``doc_id``, ``stratum``, the ``text_counts``, ``base_failed`` (too short or repetitive
    to need calibration), ``kept``, ``broken_rules`` and ``false_rejection_bound``. Except with
    ``error_chance``, in no stratum do the rules reject more than ``max_false_rejection`` of the
    good texts that pass the base test.

    Null and empty texts fail the base test. Null is a stratum like any other. A stratum with too
    few labels to certify a rung has a null bound, and its rules reject nothing. Repeated rows and
    null ids each get their verdict; copies of a text count once in calibration, and null or
    contradictory labels not at all. No documents give no rows.
    """
    counts = stored(measure(documents, stratum))
    cutoffs = calibrate(counts, labels, rules, max_false_rejection, error_chance)
    chosen = cutoffs.select("stratum", "rung", "false_rejection_bound")
    broken = [
        when(rule.first_rejecting_rung() <= col("rung"), rule.name) for rule in rules
    ]
    return (
        join_back(counts, chosen, ["stratum"], "left")
        .withColumn("broken_rules", array_compact(array(*broken)))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop("text_hash", "rung")
    )


def measure(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """The counts that the rules judge, and the outcome of the base test."""
    counts = text_counts(
        documents, *document_key_columns(), col(stratum).alias("stratum")
    )
    words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * words
    return counts.withColumn("base_failed", (words < MIN_WORDS) | repetitive)


def calibrate(
    counts: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    error_chance: float = 0.05,
) -> DataFrame:
    """For each stratum of ``measure`` that has a certified rung: its evidence and cutoffs.

    Of the rungs that reject the most bad texts net of good ones, the middle one is taken.
    """
    ladders = stored(_rejections_by_threshold(counts, labels, rules))
    level = error_chance / max(ladders.filter(col("rung") == 0).count(), 1)
    bound = upper_confidence_bound(col("good_rejected"), col("good"), lit(level))
    ladder = Window.partitionBy("stratum")
    gain = col("bad_rejected") - col("good_rejected")
    return (
        ladders.withColumn("false_rejection_bound", bound)
        .filter(col("false_rejection_bound") <= max_false_rejection)
        .withColumn("best", gain == F.max(gain).over(ladder))
        .filter("best")
        .withColumn("ties", sort_array(collect_list("rung").over(ladder)))
        .filter(col("rung") == get("ties", shiftright(size("ties") - 1, 1)))
        .drop("best", "ties")
        .withColumns(
            {f"{rule.name}_cutoff": rule.cutoff(col("rung")) for rule in rules}
        )
    )


def _rejections_by_threshold(
    counts: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    first = array_min(array(*(rule.first_rejecting_rung() for rule in rules)))
    histograms = (
        counts.filter(~col("base_failed"))
        .join(get_consistent_labels(labels, "quality"), "doc_id")
        .groupBy("stratum", "label", first.alias("first"))
        .agg(count_distinct("text_hash").alias("texts"))
        .groupBy("stratum")
        .agg(collect_list(struct("label", "first", "texts")).alias("cells"))
    )

    def rejected(label: int, rung: Column | int) -> Column:
        cells = F.filter(
            "cells", lambda cell: (cell.label == label) & (cell.first <= rung)
        )
        return aggregate(
            cells, lit(0).cast("long"), lambda total, cell: total + cell.texts
        )

    return histograms.withColumn(
        "rung", explode(sequence(lit(0), lit(THRESHOLD_STEPS)))
    ).select(
        "stratum",
        "rung",
        rejected(1, THRESHOLD_STEPS + 1).alias("good"),
        rejected(1, col("rung")).alias("good_rejected"),
        rejected(0, col("rung")).alias("bad_rejected"),
    )
