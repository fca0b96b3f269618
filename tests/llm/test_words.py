"""Test that batch tokenization matches tokenizing each text individually."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.tasks import ROW_BYTES, iter_chunks
from fareloom.llm.words import character_ngrams, split_terms, split_words
from tests.llm.corpora import words_of

TEXTS = st.lists(st.text("ab \t\n\x0b\x0c\r\x00\x1c\xa0é😀", max_size=30), max_size=5)


def to_word_lists(words):
    word_ids, vocabulary = words.numbered()
    flat_words = [word[:-1] for word in vocabulary.take(word_ids).to_pylist()]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert to_word_lists(words) == [words_of(text) for text in texts]
    flat_words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_terms_ignore_case_and_punctuation():
    terms = split_terms(pa.array(["«Ça-va?» “Oui”—3x、ÑU", "?!"]))
    assert to_word_lists(terms) == [["ça", "va", "oui", "3x", "ñu"], []]


def test_ngrams_are_independent_of_adjacent_rows():
    def get_middle_row_buckets(texts):
        ngrams = character_ngrams(pa.array(texts), (1, 4), 20)
        return [
            buckets[offsets[1] : offsets[2]].tolist() for buckets, offsets in ngrams
        ]

    assert get_middle_row_buckets(["a", "née", "b"]) == get_middle_row_buckets(
        ["", "née", "other"]
    )


def test_chunks_are_size_bounded_but_never_split_a_row():
    texts = pa.array(["a" * 5000, "b", None, "c", "d" * 5000])
    assert [len(texts[rows]) for rows in iter_chunks(texts, 2 * ROW_BYTES + 1)] == [
        1,
        2,
        1,
        1,
    ]
