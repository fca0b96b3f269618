"""Counts that describe a text's shape, computed within each row by built-in functions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fareloom.llm.corpus import WORD_PATTERN, let, sanitize_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


def text_counts(documents: DataFrame, *carried: Column) -> DataFrame:
    """One row per row of ``documents``: the ``carried`` columns and these counts, 0 for null text.

    ``n_words`` and ``word_chars``: words and the characters in them. ``n_symbols``, ``n_capitals``
    and ``n_digits``: characters of those kinds. ``n_dup_lines``: lines with a word that equal an
    earlier line. ``n_repeat_words``: words in five-word windows that the text holds twice or more.
    """
    rows = documents.select(
        struct(*carried).alias("carried"), sanitize_text().alias("text")
    )
    rows = rows.withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit(r"\d")),
    }
    return rows.select(
        "carried.*", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Hashes show that most texts repeat no window. Only the others have theirs spelt out."""
    may_repeat = let(_sliding_windows(words, xxhash64), _count_duplicates) > 0
    spelt = _sliding_windows(words, partial(concat_ws, " "))
    return when(may_repeat, let(spelt, _count_words_in_repeated_windows)).otherwise(0)


def _sliding_windows(words: Column, combine: Callable[..., Column]) -> Column:
    def window(first: Column, start: Column) -> Column:
        return combine(first, *(words[start + n] for n in range(1, REPEAT_WINDOW)))

    starts = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    return transform(F.slice(words, 1, starts), window)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Sorting brings equal windows together."""
    placed = transform(
        windows, lambda text, at: struct(text.alias("text"), at.alias("at"))
    )
    starts = sort_array(let(sort_array(placed), _filter_adjacent_duplicates)["at"])

    def cover(state: Column, start: Column) -> Column:
        newly_covered = least(start - state.last, lit(REPEAT_WINDOW))
        return struct(start.alias("last"), (state.words + newly_covered).alias("words"))

    nothing = struct(lit(-REPEAT_WINDOW).alias("last"), lit(0).alias("words"))
    return aggregate(starts, nothing, cover).words


def _filter_adjacent_duplicates(ordered: Column) -> Column:
    return F.filter(
        ordered,
        lambda window, place: (window.text == get(ordered, place - 1).text)
        | (window.text == get(ordered, place + 1).text),
    )
