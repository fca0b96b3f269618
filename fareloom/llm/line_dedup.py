"""Removing lines that repeat an earlier line of the corpus, exactly or within a few edits.

Only built-in functions are used. One pass reduces every line to a 128-bit digest and the keys of
its segments. After that, only texts that hold a candidate or lose a line are taken apart again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    inline_outer,
    least,
    lit,
    ltrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fareloom.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    join_aggregate,
    let,
    stored,
    unique_column_name,
)
from fareloom.llm.edit_join import (
    find_candidates,
    line_id,
    verify_candidates,
    with_segment_keys,
)
from fareloom.operators.joins import broadcast_if_small, fits_broadcast

DIGEST_COLUMNS = ["id", "check"]
WHITE_SPACE = " \t\n\v\f\r"
# A shorter line is a word or a few, and two edits turn it into an unrelated one.
MIN_CHARS = 15


def dedupe_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Take out every line that equals an earlier one or is within ``max_edits`` of it.

    Earlier means in a document with a smaller id, or further up in the same one; lines are judged
    on the input. Lines of under ``min_chars`` only match exactly, and lines without a word stay.
    Returns, for every row, ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``,
    ``n_links`` (similar but different lines, summed over its lines) and ``removed``: each lost
    line's number from 0, with the place and distance of the earliest line that it matches.

    A null text stays null and has no lines. Rows with the same id are ordered by a hash of their
    text, and rows equal in id and text each get the result of one. A row with a null id has no
    place in the order, so it neither loses lines nor counts as earlier.
    """
    verdicts = _broadcast_if_small(
        _compute_line_removals(documents, max_edits, min_chars)
    )
    removed = coalesce("removed", array())
    return (
        documents.select(*document_key_columns(), "text")
        .join(verdicts, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            _remove_lines(col("text"), removed["line_no"]).alias("text"),
            coalesce(array_size(split("text", "\n")), lit(0))
            .cast("long")
            .alias("n_lines"),
            size(removed).cast("long").alias("n_removed"),
            coalesce("n_links", lit(0)).alias("n_links"),
            removed.alias("removed"),
        )
    )


def strip_duplicate_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = MIN_CHARS
) -> DataFrame:
    """The rows with all their columns and the text that ``dedupe_lines`` leaves.

    A row that loses all its words is dropped. ``n_chars``, if there is one, follows the text.
    """
    name = unique_column_name(documents, "verdict")
    verdict = col(name)
    verdicts = _compute_line_removals(documents, max_edits, min_chars).filter(
        size("removed") > 0
    )
    verdicts = _broadcast_if_small(verdicts).select(
        struct(*DOCUMENT_KEY, "removed").alias(name)
    )
    same = [
        column == verdict[field]
        for column, field in zip(document_key_columns(), DOCUMENT_KEY)
    ]
    stripped = documents.join(verdicts, same, "left")
    stripped = stripped.withColumn(
        "text", _remove_lines(col("text"), verdict.removed.line_no)
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        stripped = stripped.withColumn(
            "n_chars", when(verdict.isNull(), col("n_chars")).otherwise(length)
        )
    return stripped.filter(verdict.isNull() | _has_word(col("text"))).drop(name)


def _compute_line_removals(
    documents: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """``removed`` and ``n_links`` of the documents that have either."""
    lines = _explode_lines(documents).withColumn("check", _digest("line")[1])
    keyed = stored(with_segment_keys(lines, max_edits, min_chars).drop("line"))
    candidates = find_candidates(keyed, max_edits)
    places = _candidate_positions(keyed.filter("own"), candidates)
    copies = count("*").alias("copies")
    firsts = stored(
        places.groupBy(*DIGEST_COLUMNS).agg(F.min("place").alias("first"), copies)
    )

    holders = (
        firsts.join(candidates, "id", "left_semi").select("first.doc_id").distinct()
    )
    holding = documents.select(document_key_columns()[0], "text")
    holding = holding.join(broadcast_if_small(stored(holders)), "doc_id", "left_semi")
    pairs = verify_candidates(candidates, _explode_lines(holding), max_edits)
    neighbours = _earliest_neighbours(pairs, firsts)
    matched = firsts.join(neighbours, DIGEST_COLUMNS, "left")
    matched = matched.filter((col("copies") > 1) | col("n_links").isNotNull())

    exact = struct("first", lit(0).alias("distance"))
    match = least(exact, col("nearly"))
    removal = struct(
        "place.line_no",
        match.first.doc_id.alias("source_doc_id"),
        match.first.line_no.alias("source_line_no"),
        match.distance.alias("distance"),
    )
    judged = (
        join_aggregate(places, matched, DIGEST_COLUMNS)
        .select(
            "place",
            "n_links",
            when(match.first < col("place"), removal).alias("removal"),
        )
        .filter(col("removal").isNotNull() | col("n_links").isNotNull())
        .distinct()
    )
    return stored(
        judged.groupBy(*(col("place")[name].alias(name) for name in DOCUMENT_KEY)).agg(
            sort_array(collect_list("removal")).alias("removed"),
            F.sum("n_links").alias("n_links"),
        )
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """The identity, ``line_no`` and ``line`` of all lines with a word, in rows with an id."""

    def numbered(line: Column, number: Column) -> Column:
        return struct(number.alias("line_no"), line.alias("line"))

    lines = F.filter(
        transform(split("text", "\n"), numbered), lambda x: _has_word(x.line)
    )
    texts = documents.select(*document_key_columns(), "text").filter(
        col("doc_id").isNotNull()
    )
    return texts.select(*DOCUMENT_KEY, inline(lines))


def _candidate_positions(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """The digest and ``place`` of the lines that may have a copy or a similar line."""
    repeated = lines.groupBy("id").count().filter(col("count") > 1)
    suspects = stored(repeated.select("id").union(candidates.select("id").distinct()))
    lines = lines.join(broadcast_if_small(suspects), "id", "left_semi")
    return stored(
        lines.select(*DIGEST_COLUMNS, struct(*DOCUMENT_KEY, "line_no").alias("place"))
    )


def _broadcast_if_small(verdicts: DataFrame) -> DataFrame:
    """Marked for broadcast if they measure small enough, which spares the texts a shuffle."""
    flat = verdicts.select(*DOCUMENT_KEY, "n_links", inline_outer("removed"))
    return broadcast(verdicts) if fits_broadcast(flat) else verdicts


def _earliest_neighbours(pairs: DataFrame, firsts: DataFrame) -> DataFrame:
    """For each line with similar lines: their number, and where and how far the earliest is."""

    def link(line: str, neighbour: str) -> Column:
        return struct(
            struct(*_digest(line)).alias("of"), *_digest(neighbour), "distance"
        )

    both_ways = pairs.select(
        inline(array(link("line", "other"), link("other", "line")))
    )
    own = [col("of")[name].alias(f"own_{name}") for name in DIGEST_COLUMNS]
    links = broadcast_if_small(
        stored(both_ways.select(*own, *DIGEST_COLUMNS, "distance"))
    )
    return (
        firsts.join(links, DIGEST_COLUMNS)
        .groupBy(*(col(f"own_{name}").alias(name) for name in DIGEST_COLUMNS))
        .agg(
            F.min(struct("first", "distance")).alias("nearly"),
            count("*").alias("n_links"),
        )
    )


def _digest(line: str) -> list[Column]:
    return [line_id(line), xxhash64(lit(1), line).alias("check")]


def _has_word(text: Column) -> Column:
    return ltrim(text, lit(WHITE_SPACE)) != ""


def _remove_lines(text: Column, numbers: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    return when(size(numbers) > 0, let(split(text, "\n"), remaining)).otherwise(text)
