"""Test the text counts and the false-rejection bounds of the calibrated cutoffs."""

import math

import pytest
from pyspark.sql.functions import col, lit

from fareloom.llm.binomial import upper_confidence_bound
from fareloom.llm.quality_rules import apply_quality_rules, calibrate, measure
from fareloom.llm.queries import quality_verdicts
from tests.llm.corpora import (
    make_documents,
    generate_text,
    query_documents,
    read_sample_table,
    make_table,
)
from tests.support import (
    assert_same_rows,
    load_library_sql,
    get_physical_plan,
    collect_rows,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_for_edge_case_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \n\n \n": (0, 0, 0, 0, 0, True),
        "a#\xa0😀 <b>\na#\xa0😀 <b>\n a#\xa0😀 <b>": (6, 21, 9, 1, 0, True),
        "x x x x x x": (6, 6, 0, 0, 6, True),
        "a b c d e f - a b c d e\tf g": (14, 14, 0, 0, 12, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
    }
    counts = measure(make_documents(spark, enumerate(expected)))
    assert "Python" not in get_physical_plan(counts)
    assert collect_rows(counts.orderBy("doc_id"), *COUNT_COLUMNS) == list(
        expected.values()
    )


def test_sample_matches_reference_sql_and_has_low_error_rates(spark, medium_source):
    verdicts = quality_verdicts(spark, medium_source).toArrow()
    sample = read_sample_table(medium_source, "documents")
    expected = query_documents(sample, load_library_sql("llm/text_counts"))
    assert_same_rows(
        collect_rows(verdicts, *expected.column_names), collect_rows(expected)
    )

    labelled = verdicts.join(
        read_sample_table(medium_source, "labels"), "doc_id", join_type="inner"
    )
    has_bound = labelled["false_rejection_bound"].is_valid()
    calibrated = collect_rows(labelled.filter(has_bound), "quality", "kept")
    assert calibrated.count((1, False)) < 0.1 * calibrated.count((1, True))
    assert calibrated.count((0, True)) < 0.1 * calibrated.count((0, False))


def test_binomial_cdf_at_upper_bound_equals_significance_level(spark):
    cases = [
        (0, 1),
        (0, 59),
        (3, 20),
        (19, 21),
        (40, 1000),
        (3000, 100_000),
        (5, 5),
        (0, 0),
    ]
    bound = upper_confidence_bound(col("events"), col("trials"), lit(0.01))
    result = make_table(spark, cases, events="int64", trials="int64").withColumn(
        "bound", bound
    )
    for events, trials, rate in collect_rows(result):
        if events == trials:
            assert rate == 1
            continue
        log_terms = (
            math.lgamma(trials + 1)
            - math.lgamma(k + 1)
            - math.lgamma(trials - k + 1)
            + k * math.log(rate)
            + (trials - k) * math.log1p(-rate)
            for k in range(events + 1)
        )
        assert sum(map(math.exp, log_terms)) == pytest.approx(0.01, rel=1e-6)


def test_calibrates_cutoff_per_stratum_with_enough_labels(spark):
    def generate_text_with_symbols(seed, num_symbols):
        return generate_text(seed, 100) + "#" * num_symbols

    # Thirty symbols indicate low quality in prose, but are normal in code. "rare" has too few labels.
    specs = [
        ("prose", 0, 1, 120),
        ("prose", 30, 0, 10),
        (None, 30, 1, 120),
        (None, 90, 0, 10),
    ]
    specs += [("rare", 0, 1, 20), ("rare", 90, 0, 10)]
    doc_specs = [spec[:3] for spec in specs for _ in range(spec[3])]
    docs = make_documents(
        spark,
        [
            (n, generate_text_with_symbols(n, spec[1]), spec[0])
            for n, spec in enumerate(doc_specs)
        ],
    )
    labels = make_table(
        spark, enumerate(spec[2] for spec in doc_specs), doc_id="int64", quality="int32"
    )

    verdicts = apply_quality_rules(docs, labels)
    actual = set(
        collect_rows(verdicts, "stratum", "n_symbols", "kept", "false_rejection_bound")
    )
    bound = 1 - (0.05 / 3) ** (1 / 120)
    expected = [
        ("prose", 0, True),
        ("prose", 30, False),
        (None, 30, True),
        (None, 90, False),
    ]
    uncalibrated = [("rare", 0, True, None), ("rare", 90, True, None)]
    assert_same_rows(actual, [(*verdict, bound) for verdict in expected] + uncalibrated)


def test_duplicates_of_one_text_yield_no_cutoffs(spark):
    duplicate_docs = make_documents(
        spark, [(n, generate_text(0, 50), "prose") for n in range(200)]
    )
    labels = make_table(
        spark, [(n, 1) for n in range(200)], doc_id="int64", quality="int32"
    )
    assert calibrate(measure(duplicate_docs), labels).isEmpty()
