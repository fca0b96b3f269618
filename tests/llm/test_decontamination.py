"""Test the randomized SVD against an exact SVD, and the leak search against brute force."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.decontamination import (
    LeakCriteria,
    find_leaks,
    flag_contaminated,
    find_skipped_items,
)
from fareloom.llm.latent_space import NUM_TERMS, Passages, fit_latent_space
from fareloom.llm.overlap import WordPattern
from fareloom.llm.queries import benchmark_leaks
from fareloom.llm.words import split_terms
from tests.llm.corpora import (
    make_documents,
    generate_text,
    read_sample_table,
    make_table,
)
from tests.support import assert_same_rows, collect_rows


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=70), st.text("abcd", max_size=30), st.integers(1, 6))
def test_lcs_and_ngram_overlap_match_brute_force(item, text, ngram_size):
    prev_row = [0] * (len(text) + 1)
    for item_word in item:
        curr_row = [0]
        for i, text_word in enumerate(text):
            curr_row.append(
                prev_row[i] + 1
                if item_word == text_word
                else max(prev_row[i + 1], curr_row[-1])
            )
        prev_row = curr_row
    pattern = WordPattern(item)
    assert pattern.longest_common_subsequence(text) == prev_row[-1]
    ngrams = (text[i : i + ngram_size] for i in range(len(text) - ngram_size + 1))
    assert pattern.shares_run(text, ngram_size) == any(
        ngram in item for ngram in ngrams
    )


def test_randomized_svd_matches_exact_svd(spark):
    def build_term_matrix(texts):
        passages = Passages(split_terms(pa.array(texts)))
        term_counts = np.zeros((NUM_TERMS, len(passages)))
        passages.add_transposed_times(np.eye(len(passages)), term_counts)
        assert term_counts.sum(axis=0).tolist() == [32, 32, 18] * len(texts)
        return term_counts.T / np.sqrt(len(passages))

    corpus = [
        generate_text(n % 4, 50, "north" if n % 3 else "south") for n in range(30)
    ]
    queries = [generate_text("query", 50)]
    input_dfs = (make_documents(spark, enumerate(texts)) for texts in (corpus, queries))
    space = fit_latent_space(*input_dfs, rank=6, passes=3)
    matrix = (
        np.vstack([build_term_matrix(corpus), build_term_matrix(queries)]) * space.idf
    )
    assert space.singular_values == pytest.approx(
        np.linalg.svdvals(matrix)[:6], rel=0.01
    )
    assert np.linalg.norm(matrix @ space.directions, axis=0) == pytest.approx(
        space.singular_values, rel=0.01
    )


def test_finds_quoted_and_paraphrased_items_across_blocks(spark):
    items = [
        (f"item {n}", generate_text(f"item {n}", 30), generate_text(-n, 3))
        for n in range(1, 30)
    ]
    items += [
        ("long", generate_text("long", 400), None),
        ("tiny", "ka ri", None),
        (None, None, None),
    ]

    def paraphrase(text):
        """Replace every third word with a synthetic token."""
        return " ".join(
            f"x{i}" if i % 3 == 1 else word for i, word in enumerate(text.split())
        )

    snippets = [
        items[0][1].upper().replace(" ", ",\n"),
        f"{paraphrase(items[1][1])} {items[1][2]}",
        " ".join(generate_text("long", 400).split()[200:230]),
        paraphrase(items[2][1]),
        " ".join(random.Random(1).sample(items[3][1].split(), 30)),
        f"ka ri {items[4][2]}",
        *[""] * 60,
    ]
    texts = [
        f"{generate_text(n, 100 + n)} {snippet} {generate_text(n + 0.5, 80)}"
        for n, snippet in enumerate(snippets)
    ]
    benchmark = make_table(
        spark, items, item_id="string", text="string", answer="string"
    )
    leaks = find_leaks(
        make_documents(spark, enumerate(texts)), benchmark, block_bytes=8000
    )
    assert_same_rows(
        collect_rows(leaks, "doc_id", "item_id", "has_answer"),
        [(0, "item 1", False), (1, "item 2", True), (2, "long", False)],
    )


def test_finds_short_quotes_and_short_items_in_large_benchmark(spark):
    items = [
        generate_text(f"item {n}", 8 + n % 5 if n % 2 else 50).split()
        for n in range(4000)
    ]
    snippets = [
        item if n % 2 else item[n % 37 :][:13] for n, item in enumerate(items[:400])
    ]
    texts = [
        f"{generate_text(n, 40 + n % 16)} {' '.join(snippet)} {generate_text(n + 0.5, 40)}"
        for n, snippet in enumerate(snippets)
    ]
    benchmark = make_table(
        spark, enumerate(map(" ".join, items)), item_id="int64", text="string"
    )
    leaks = find_leaks(make_documents(spark, enumerate(texts)), benchmark)
    assert_same_rows(
        collect_rows(leaks, "doc_id", "item_id"), [(n, n) for n in range(400)]
    )


def test_leak_search_matches_brute_force_sliding_window(spark):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(300)]

    def sample_words(count):
        return rng.choices(vocabulary, [1 / (n + 3) for n in range(300)], k=count)

    def add_noise(words):
        """Apply random word deletions and insertions."""
        keep_prob = rng.choice([0.5, 0.6, 0.8, 1])
        max_gap = rng.choice([0, 0, 2, 6, 16])
        chunks = ([word, *sample_words(rng.randint(0, max_gap))] for word in words)
        return [word for chunk in chunks if rng.random() < keep_prob for word in chunk]

    def brute_force_leaks(text, words, answer):
        pattern = WordPattern(words)
        window_size = len(words) + len(answer) + 64 + len(words) // 4 * 2
        for start in range(max(len(text) - window_size, 0) + 1):
            window = text[start : start + window_size]
            lcs_length = pattern.longest_common_subsequence(window)
            has_answer = (
                f" {' '.join(answer or words[-5:])} " in f" {' '.join(window)} "
            )
            is_quoted = lcs_length >= 13 and pattern.shares_run(window, 13)
            if is_quoted or lcs_length / len(words) >= (0.5 if has_answer else 0.8):
                yield lcs_length / len(words), has_answer

    items = [
        (sample_words(item_len), sample_words(answer_len))
        for item_len in (8, 10, 15, 45)
        for answer_len in (0, 1, 2, 3, 90)
    ]
    texts = [
        sample_words(rng.choice([0, 3, 90]))
        + add_noise(words)
        + rng.choice([answer, words[-14:], []])
        for words, answer in items * 12
    ]
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best_match := max(brute_force_leaks(text, *item), default=None))
    ]
    records = [
        (n, " ".join(words), " ".join(answer))
        for n, (words, answer) in enumerate(items)
    ]
    benchmark = make_table(
        spark, records, item_id="int64", text="string", answer="string"
    )
    leaks = find_leaks(
        make_documents(spark, enumerate(map(" ".join, texts))), benchmark
    )
    assert len(expected) > 100
    assert_same_rows(
        collect_rows(leaks, "doc_id", "item_id", "lcs_share", "has_answer"), expected
    )


def test_finds_short_question_only_with_its_answer(spark):
    lengths = enumerate([(7, 20), (7, 1), (4, 4)])
    items = [
        (n, generate_text(f"q{n}", question_len), generate_text(f"a{n}", answer_len))
        for n, (question_len, answer_len) in lengths
    ]
    snippets = [f"{question}? Answer: {answer}" for _, question, answer in items]
    snippets += [items[0][1], items[2][1], items[2][2]]
    texts = [
        f"{generate_text(n, 60)} {snippet} {generate_text(n + 0.5, 60)}"
        for n, snippet in enumerate(snippets)
    ]
    benchmark = make_table(
        spark, items, item_id="int64", text="string", answer="string"
    )
    leaks = find_leaks(make_documents(spark, enumerate(texts)), benchmark)
    assert_same_rows(
        collect_rows(leaks, "doc_id", "item_id", "lcs_share", "has_answer"),
        [(n, n, 1.0, True) for n in range(3)],
    )


def test_reports_items_too_short_to_search_even_with_answer(spark):
    items = [
        (1, generate_text(1, 7), None),
        (2, generate_text(2, 4), generate_text(3, 3)),
        (3, None, generate_text(4, 9)),
    ]
    items += [
        (4, generate_text(5, 8), None),
        (5, generate_text(6, 4), generate_text(7, 4)),
        items[0],
    ]
    benchmark = make_table(
        spark, items, item_id="int64", text="string", answer="string"
    )
    with pytest.warns(UserWarning, match="too short to be searched: 3,"):
        leaks = find_leaks(
            make_documents(spark, [(1, generate_text(1, 7))]),
            benchmark.filter("item_id < 4"),
        )
    assert leaks.isEmpty()
    assert_same_rows(
        collect_rows(find_skipped_items(benchmark), "item_id"), [(1,), (2,), (3,)]
    )


def test_sample_contamination_matches_exhaustive_ngram_search(spark, medium_source):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            read_sample_table(medium_source, "benchmark")["text"].to_pylist(),
        )
    )
    texts = collect_rows(
        read_sample_table(medium_source, "documents"), "doc_id", "text"
    )
    expected = {
        doc_id for doc_id, text in texts if benchmark_ngrams & extract_ngrams(text)
    }
    flags = collect_rows(
        benchmark_leaks(spark, medium_source), "doc_id", "contaminated"
    )
    actual = {doc_id for doc_id, contaminated in flags if contaminated}
    assert len(flags) == len(texts)
    assert actual == expected != set()


def test_cosine_search_finds_verbatim_and_reordered_items(spark):
    items = [
        (n, generate_text(f"item {n}", 32), generate_text(f"answer {n}", 3))
        for n in range(20)
    ]

    def reverse_clauses(text):
        """Simulate reordered clauses by reversing the order of the text's eight-word chunks."""
        return " ".join(" ".join(text.split()[i : i + 8]) for i in (24, 16, 8, 0))

    snippets = [
        items[0][1],
        f"{reverse_clauses(items[1][1])} {items[1][2]}",
        reverse_clauses(items[2][1]),
    ]
    snippets += [items[3][2], *[""] * 60]
    texts = [
        f"{generate_text(n, 70 + n)} {snippet} {generate_text(n + 0.5, 80)}"
        for n, snippet in enumerate(snippets)
    ]
    corpus = make_documents(spark, enumerate(texts))
    benchmark = make_table(
        spark, items, item_id="int64", text="string", answer="string"
    )

    leaks = find_leaks(corpus, benchmark)
    assert_same_rows(
        collect_rows(leaks, "item_id", "found_by"), [(0, "cosine"), (1, "cosine")]
    )
    flagged = flag_contaminated(corpus, leaks).filter("contaminated AND cosine >= 0.5")
    assert_same_rows(
        collect_rows(flagged, "doc_id", "has_answer"), [(0, False), (1, True)]
    )
    lookup_only_leaks = find_leaks(corpus, benchmark, LeakCriteria(min_cosine=1.1))
    assert collect_rows(lookup_only_leaks, "item_id", "found_by") == [(0, "lookup")]


def test_fit_latent_space_has_bounded_peak_memory(spark):
    corpus = make_documents(spark, [(n, generate_text(n, 60)) for n in range(150)])
    tracemalloc.start()
    try:
        space = fit_latent_space(corpus, corpus)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert space.directions.shape == (NUM_TERMS, 96)
    assert peak_bytes < 90e6
