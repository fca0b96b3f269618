"""Test the FM-index and substring deduplication against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.arrays import lengths_to_offsets
from fareloom.llm.fm_index import FMIndex
from fareloom.llm.queries import repeated_passages
from fareloom.llm.substring_dedup import remove_repeated_passages
from fareloom.session import temporary_settings
from tests.llm.corpora import (
    make_documents,
    generate_text,
    query_documents,
    read_sample_table,
    words_of,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    load_library_sql,
    collect_rows,
)

SEQUENCES = st.lists(st.lists(st.integers(0, 3), max_size=14), min_size=1, max_size=6)


def to_ragged_array(sequences):
    return np.array(sum(sequences, []), int), lengths_to_offsets(
        np.array(list(map(len, sequences)))
    )


def suffixes(sequences):
    return [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]


def longest_match(suffix, candidates):
    lengths = range(len(suffix) + 1)
    return max(
        n
        for n in lengths
        if not n or any(candidate[:n] == suffix[:n] for candidate in candidates)
    )


@settings(deadline=None, database=None)
@given(
    SEQUENCES,
    st.lists(st.lists(st.integers(0, 9), max_size=14), min_size=1, max_size=4),
)
def test_matching_statistics_for_query_sequences(indexed, queries):
    symbols, offsets = to_ragged_array(queries)
    position_limits = np.full(len(symbols), sum(map(len, indexed)))
    actual = FMIndex(*to_ragged_array(indexed)).matching_statistics(
        symbols, offsets, position_limits
    )
    assert actual.tolist() == [
        longest_match(s, suffixes(indexed)) for s in suffixes(queries)
    ]


@settings(deadline=None, database=None)
@given(SEQUENCES)
def test_matching_statistics_limited_to_earlier_positions(sequences):
    symbols, offsets = to_ragged_array(sequences)
    actual = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, np.arange(len(symbols))
    )
    all_suffixes = suffixes(sequences)
    assert actual.tolist() == [
        longest_match(suffix, all_suffixes[:i]) for i, suffix in enumerate(all_suffixes)
    ]


def brute_force_dedup(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text


@pytest.mark.parametrize(
    ("window", "sizes"),
    [(20, {}), (20, {"shard_words": 500, "crowd_limit": 6}), (3, {"shard_words": 500})],
)
def test_dedup_matches_brute_force_regardless_of_sharding(spark, window, sizes):
    rng = random.Random(1)
    shared_words = generate_text("shared", 90).split()

    def sample_excerpt():
        start = rng.randrange(60)
        return " ".join(shared_words[start : start + rng.randint(15, 30)])

    texts = [
        f"{generate_text(n, n % 7)}\n{sample_excerpt()}\t{sample_excerpt()} {generate_text(-n, 9)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(3)]
    texts += [
        "la " * 500,
        "a b c " * 40,
        *[generate_text("copy", 45)] * 30,
        " ".join(shared_words[:19]),
        "",
    ]
    texts += [
        " ".join((generate_text(f"loop {n}", n).split() * 22)[: 21 + n])
        for n in range(1, 22)
    ]
    with temporary_settings(spark, LARGE_SCALE_CONF if sizes else {}):
        records = rng.sample(list(enumerate(texts)), len(texts))
        result = remove_repeated_passages(
            make_documents(spark, records), window, **sizes
        ).toArrow()
    assert_same_rows(
        collect_rows(result.drop_columns("removed")), brute_force_dedup(texts, window)
    )
    for count, intervals in collect_rows(result, "n_removed", "removed"):
        assert count == sum(
            interval["end"] - interval["start"] for interval in intervals
        )


def test_repeated_passages_match_reference_sql_on_sample_data(spark, medium_source):
    sample = read_sample_table(medium_source, "documents")
    expected = query_documents(sample, load_library_sql("llm/repeated_passages"))
    assert_same_rows(
        collect_rows(repeated_passages(spark, medium_source)), collect_rows(expected)
    )


def test_keeps_only_first_occurrence_of_phrase_repeated_in_many_contexts(spark):
    phrase = generate_text("phrase", 26)
    texts = [
        f"{generate_text(n % 45, 15)} {phrase} {generate_text(f'end {n % 50}', 15)}"
        for n in range(60)
    ]
    seen, expected = set(), []
    for words in map(str.split, texts):
        removed_positions = set()
        for i in range(len(words) - 19):
            if (ngram := tuple(words[i : i + 20])) in seen:
                removed_positions.update(range(i, i + 20))
            seen.add(ngram)
        expected.append(
            " ".join(word for i, word in enumerate(words) if i not in removed_positions)
        )
    deduped_df = remove_repeated_passages(
        make_documents(spark, enumerate(texts)), crowd_limit=10
    )
    assert_same_rows(collect_rows(deduped_df, "doc_id", "text"), enumerate(expected))
