"""Test the edit distance, similarity join and line deduplication against brute force."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, md5

from fareloom.llm.edit_distance import bounded_edit_distance
from fareloom.llm.edit_join import resegment_hot_keys, find_similar_lines
from fareloom.llm.line_dedup import dedupe_lines, strip_duplicate_lines
from fareloom.session import temporary_settings
from tests.llm.corpora import make_documents, levenshtein, make_table
from tests.support import LARGE_SCALE_CONF, assert_same_rows, collect_rows


def apply_random_edits(text, num_edits, rng, alphabet="abé😀"):
    """Apply up to ``num_edits`` random character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_bounded_edit_distance_is_exact_within_bound(spark):
    rng, bounds = random.Random(1), [0, 1, 2, 5]
    texts = [
        "".join(rng.choices("ab", k=rng.choice([0, 1, 3, 9, 90]))) for _ in range(1500)
    ]
    pairs = [(text, apply_random_edits(text, rng.randint(0, 7), rng)) for text in texts]
    left, right = col("one"), col("other")
    distances = make_table(spark, pairs, one="string", other="string").select(
        F.levenshtein(left, right),
        *(
            bounded_edit_distance(left, right, bound).alias(f"within_{bound}")
            for bound in bounds
        ),
    )
    for exact, *bounded in collect_rows(distances):
        assert bounded == [min(exact, bound + 1) for bound in bounds]


@pytest.mark.parametrize(("max_edits", "tile_lines"), [(1, 512), (2, 4), (3, 4)])
def test_similarity_join_finds_each_pair_once(spark, max_edits, tile_lines):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abc", k=length)) for length in (11, 12, 13, 22, 23)
    ]
    lines = [
        apply_random_edits(line, rng.randint(0, 4), rng)
        for line in originals
        for _ in range(25)
    ]
    long_lines = sorted(
        {line for line in lines if len(line) >= 12}, key=lambda line: (len(line), line)
    )
    pairs = (
        (line, other, levenshtein(line, other))
        for other, line in combinations(long_lines, 2)
    )
    with temporary_settings(spark, LARGE_SCALE_CONF if tile_lines < 512 else {}):
        lines_df = make_table(spark, zip([*lines, None]), line="string")
        actual = collect_rows(
            find_similar_lines(lines_df, max_edits, min_chars=12, tile_lines=tile_lines)
        )
    assert_same_rows(actual, [pair for pair in pairs if pair[2] <= max_edits])


@pytest.mark.parametrize("max_edits", [2, 4])
def test_similarity_join_finds_pairs_within_and_across_length_buckets(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abcé", k=length)) for length in (31, 64, 71, 128, 143, 270)
    ]
    lines = {
        apply_random_edits(line, rng.randint(0, 4), rng)
        for line in originals
        for _ in range(40)
    }
    lines_df = make_table(spark, zip(lines), line="string")
    long_lines_df = lines_df.filter(F.length("line") >= 30)
    join_condition = expr("(length(line), line) > (length(other), other)")
    pairs = long_lines_df.join(long_lines_df.toDF("other"), join_condition)
    pairs = pairs.withColumn("distance", F.levenshtein("line", "other", max_edits))
    assert_same_rows(
        collect_rows(find_similar_lines(lines_df, max_edits)),
        collect_rows(pairs.filter("distance > 0")),
    )


def test_resegments_hot_key_on_variable_part_of_templated_lines(spark):
    line = concat(lit("This message was sent as item "), md5(col("id").cast("string")))
    hot_key_columns = {
        "key": lit(7).cast("long"),
        "indexed": lit(True),
        "chars": F.length("line"),
    }
    entries = spark.range(5000).select(line.alias("line")).withColumns(hot_key_columns)
    resegmented = resegment_hot_keys(entries, max_edits=2, tile_lines=256).filter(
        "indexed"
    )
    assert collect_rows(
        resegmented.groupBy("key").count().agg(F.sum("count"), F.max("count"))
    ) == [(15_000, 1)]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"]
)
def test_removes_exact_and_near_duplicates_of_earlier_lines(spark, settings):
    notice = "Subscribe to our newsletter, issue {}".format
    texts = {
        5: f"{notice('1000')}\nShort.\n\n{notice('1000')}",
        6: f"Short.\nShirt.\n\n{notice('1022')}",
        # Two edits from a line that is itself removed, and four from the first line.
        7: f"{notice('3322')}\n{notice('7777')}",
    }
    with temporary_settings(spark, settings):
        result = (
            dedupe_lines(make_documents(spark, reversed(texts.items())))
            .orderBy("doc_id")
            .toArrow()
        )
    assert collect_rows(result.drop_columns("removed")) == [
        (5, f"{notice('1000')}\nShort.\n", 4, 1, 2),
        (6, "Shirt.\n", 4, 2, 2),
        (7, notice("7777"), 2, 1, 1),
    ]
    removed = [
        [tuple(line.values()) for line in lines]
        for lines in result["removed"].to_pylist()
    ]
    assert removed == [[(3, 5, 0, 0)], [(0, 5, 1, 0), (3, 5, 0, 2)], [(0, 6, 3, 2)]]


def test_near_duplicate_matching_requires_at_least_fifteen_characters(spark):
    def is_duplicate(line, other):
        return levenshtein(line, other) <= (
            2 if min(len(line), len(other)) >= 15 else 0
        )

    rng = random.Random(1)
    originals = ["".join(rng.choices("abcé", k=length)) for length in range(13, 32)]
    lines = [
        apply_random_edits(line, num_edits, rng)
        for line in originals
        for num_edits in (0, 1, 2, 2, 3, 4)
    ]
    expected = [
        (doc_id, line)
        for doc_id, line in enumerate(lines)
        if not any(is_duplicate(line, other) for other in lines[:doc_id])
    ]
    docs = make_documents(spark, enumerate(lines))
    assert_same_rows(
        collect_rows(dedupe_lines(docs).filter("n_removed = 0"), "doc_id", "text"),
        expected,
    )
    assert_same_rows(
        collect_rows(strip_duplicate_lines(docs), "doc_id", "text"), expected
    )
