"""Edit-distance similarity self-join of lines, using segment partitioning (Li et al., 2011).

Each line is split into ``max_edits + 1`` segments, so any similar line contains at least one of
them unchanged and at nearly the same position. Segments are indexed by line length and segment
number. Each line probes the indexes for its own and slightly shorter lengths with the substrings
that could match a segment, and the candidates are then verified. Only built-in functions are used.

Lines of similar length form a length class and share segment boundaries, measured from the nearer
end of the line. One probe therefore covers every length in a class, and only the lines it matches
are indexed by exact length.

Lines generated from the same template share a segment, which creates a hot key. Any split into the
same number of segments is equally valid, so these lines are re-segmented where they differ, and
only the keys that remain hot are salted into tiles.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fareloom.llm.corpus import join_aggregate, stored
from fareloom.llm.edit_distance import bounded_edit_distance
from fareloom.operators.joins import broadcast_if_small

# Lengths that share this many leading bits belong to the same length class.
LENGTH_CLASS_BITS = 4

# (probing line's length minus indexed line's length, segment number, position shift)
Probe = tuple[int, int, int]


def find_similar_lines(
    lines: DataFrame, max_edits: int = 2, min_chars: int = 30, tile_lines: int = 256
) -> DataFrame:
    """Return ``line``, ``other`` and ``distance`` once per distinct pair within ``max_edits``.

    ``lines`` has a ``line`` column, which may contain nulls and duplicates. Lines shorter than
    ``min_chars`` are skipped because a few edits can turn them into unrelated lines. A segment
    shared by more than ``tile_lines`` distinct lines is a hot key; this does not affect the result.
    """
    keyed_lines = stored(
        with_segment_keys(lines.select("line"), max_edits, min_chars).drop("line")
    )
    return verify_candidates(
        find_candidates(keyed_lines, max_edits), lines, max_edits, tile_lines
    )


def line_id(column: str = "line") -> Column:
    return xxhash64(column).alias("id")


def with_segment_keys(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Explode each row into one row per length class in which its ``line`` may have a match.

    Adds ``id``, ``chars`` and the lookup ``keys``. ``own`` marks the row for the line's own class,
    whose first keys are its segments. A short or null line produces only that row, with null keys.
    """
    if min_chars <= max_edits:
        raise ValueError("Lines must be longer than the number of edits")
    length = col("chars")
    segments = range(max_edits + 1)
    length_classes = [
        _length_class_min(greatest(length - n, lit(min_chars))) for n in segments
    ]
    length_classes = when(length >= min_chars, array_distinct(array(*length_classes)))
    segment_size = (col("shortest") / len(segments)).cast("int")

    segment_keys, shifted_keys = [], []
    for num_before in segments:
        num_after = max_edits - num_before
        start = (
            segment_size * num_before
            if num_before <= num_after
            else length - segment_size * (num_after + 1)
        )
        for shift in range(-min(num_before, num_after), min(num_before, num_after) + 1):
            substring = F.substring("line", start + shift + 1, segment_size)
            (shifted_keys if shift else segment_keys).append(
                xxhash64("shortest", lit(num_before), substring)
            )
    keys = when(col("shortest").isNotNull(), array(*segment_keys, *shifted_keys))
    return (
        lines.select("*", line_id(), F.length("line").alias("chars"))
        .select("*", posexplode_outer(length_classes).alias("step", "shortest"))
        .withColumns({"own": coalesce("step", lit(0)) == 0, "keys": keys})
        .drop("step", "shortest")
    )


def find_candidates(keyed_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``key``, ``id`` and ``indexed`` for lines of compatible length that share a segment.

    ``keyed_lines`` is the materialized output of ``with_segment_keys``; the text is not required.
    """
    by_class = keyed_lines.select(
        "id", "chars", "own", posexplode("keys").alias("probe", "key")
    )
    by_class = by_class.withColumn("indexed", col("own") & (col("probe") <= max_edits))
    length_diff = col("shortfall")
    by_length = (
        _filter_shared_keys(by_class)
        .withColumn("shortfall", explode(sequence(lit(0), lit(max_edits))))
        .groupBy(xxhash64("key", col("chars") - length_diff).alias("key"), "id")
        .agg(F.max(col("indexed") & (length_diff == 0)).alias("indexed"))
    )
    return stored(_filter_shared_keys(stored(by_length)))


def verify_candidates(
    candidates: DataFrame, lines: DataFrame, max_edits: int, tile_lines: int = 256
) -> DataFrame:
    """Return the similar pairs among ``candidates``, in the format of ``find_similar_lines``.

    ``lines`` must contain the text of every candidate.
    """
    texts = (
        lines.select("line", line_id())
        .join(broadcast_if_small(candidates.select("id")), "id", "left_semi")
        .distinct()
        .withColumns({"chars": F.length("line"), "parity": _parity_signature("line")})
    )
    entries = stored(candidates.join(texts, "id").drop("id"))
    return _verify_pairs(
        resegment_hot_keys(entries, max_edits, tile_lines), max_edits, tile_lines
    )


def generate_probes(max_edits: int) -> Iterator[Probe]:
    """Yield the substring probes that a line must look up, starting with its own segments.

    For two similar lines, some unchanged segment has no more edits than segments before it, and
    likewise after it. This bounds the segment's shift relative to either end of the line.
    """
    yield from ((0, segment, 0) for segment in range(max_edits + 1))
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            num_after = max_edits - segment
            shifts = range(
                max(-segment, length_diff - num_after),
                min(segment, length_diff + num_after) + 1,
            )
            yield from (
                (length_diff, segment, shift)
                for shift in shifts
                if length_diff or shift
            )


def resegment_hot_keys(
    entries: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Re-key the entries (key, indexed, line, chars) of hot keys using more selective segments."""
    hot_keys = stored(_count_tiles(entries, tile_lines).filter(col("tiles") > 1))
    if hot_keys.isEmpty():
        return entries
    # One tile is enough to show where the lines differ. The cuts affect only cost, not the result.
    first_tiles = (
        entries.filter("indexed").join(hot_keys, "key").filter(_tile_id() == 0)
    )
    with_cuts = join_aggregate(
        entries, _entropy_balanced_cuts(first_tiles, max_edits + 1), "key", "left"
    )

    cuts = [col("cuts")[n] for n in range(max_edits + 2)]
    resegmented = [
        when(
            col("chars") - cuts[-1] == length_diff,
            struct(
                _segment_key(col("key"), cuts, segment, shift).alias("key"),
                (col("indexed") & lit(shift == 0)).alias("indexed"),
            ),
        )
        for length_diff, segment, shift in generate_probes(max_edits)
    ]
    unchanged = when(col("cuts").isNull(), struct("key", "indexed"))
    other_columns = entries.drop("key", "indexed").columns
    return stored(
        with_cuts.select(
            inline(array_compact(array(unchanged, *resegmented))), *other_columns
        )
    )


def _length_class_min(length: Column) -> Column:
    low_bits = greatest(log2(length).cast("int") + 1 - LENGTH_CLASS_BITS, lit(0))
    return length.bitwiseAND(call_function("shiftleft", lit(-1), low_bits))


def _filter_shared_keys(entries: DataFrame) -> DataFrame:
    """Keep the entries whose key is indexed and shared by at least two distinct lines."""
    is_shared = F.max("indexed") & (F.min("id") < F.max("id"))
    shared_keys = (
        entries.groupBy("key").agg(is_shared.alias("met")).filter("met").select("key")
    )
    return entries.join(broadcast_if_small(stored(shared_keys)), "key", "left_semi")


def _segment_key(
    parent_key: Column, cuts: Sequence[Column], segment: int, shift: int
) -> Column:
    start, end = cuts[segment], cuts[segment + 1]
    return xxhash64(
        parent_key, lit(segment), F.substring("line", start + shift + 1, end - start)
    )


def _entropy_balanced_cuts(lines: DataFrame, num_segments: int) -> DataFrame:
    """Compute per-key ``cuts`` that split the lines into segments of equal character entropy."""
    count = col("count")
    entropy_by_position = (
        lines.select(
            "key", "chars", posexplode(split("line", "")).alias("at", "character")
        )
        .groupBy("key", "chars", "at", "character")
        .count()
        .groupBy("key", "chars", "at")
        .agg(log(F.sum(count) ** 2 / F.sum(count * count)).alias("entropy"))
    )
    key_window = Window.partitionBy("key")
    entropy_sum = F.sum("entropy")
    cumulative_entropy = entropy_sum.over(key_window.orderBy("at")) - col("entropy") / 2
    inner_cuts = (
        count_if(col("share") < n / num_segments) for n in range(1, num_segments)
    )
    return (
        entropy_by_position.withColumn(
            "share", try_divide(cumulative_entropy, entropy_sum.over(key_window))
        )
        .groupBy("key")
        .agg(
            array(lit(0), *inner_cuts, F.max("chars")).cast("array<int>").alias("cuts")
        )
    )


def _count_tiles(entries: DataFrame, tile_lines: int) -> DataFrame:
    num_tiles = ceil(F.count("*") / tile_lines).alias("tiles")
    return entries.filter("indexed").groupBy("key").agg(num_tiles)


def _tile_id() -> Column:
    return pmod(xxhash64("line"), "tiles")


def _parity_signature(column: str) -> Column:
    """Return the count parity of 64 character buckets as a bitmask. An edit flips at most 2 bits."""

    def flip_bit(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(call_function("shiftleft", one, F.ascii(character) % 64))

    one = lit(1).cast("long")
    return aggregate(split(column, ""), lit(0).cast("long"), flip_bit)


def _verify_pairs(entries: DataFrame, max_edits: int, tile_lines: int) -> DataFrame:
    """Verify candidates in the join condition, cheapest check first, so only matches are output."""
    entries = join_aggregate(entries, _count_tiles(entries, tile_lines), "key")
    probe_side = entries.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    index_side = entries.filter("indexed").select(
        col("line").alias("other"),
        _tile_id().alias("other_tile"),
        *(col(name).alias(f"other_{name}") for name in ("key", "chars", "parity")),
    )
    key_conditions = [col(name) == col(f"other_{name}") for name in ("key", "tile")]
    length_diff = col("chars") - col("other_chars")
    is_ordered = (length_diff > 0) | ((length_diff == 0) & (col("line") > col("other")))
    parity_ok = (
        bit_count(col("parity").bitwiseXOR(col("other_parity"))) <= 2 * max_edits
    )
    distance = bounded_edit_distance(col("line"), col("other"), max_edits)
    pairs = probe_side.join(
        index_side,
        [*key_conditions, when(parity_ok & is_ordered, distance <= max_edits)],
    )
    return pairs.select("line", "other").distinct().withColumn("distance", distance)
