"""Exact substring deduplication: remove passages seen earlier, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is sharded by content.
A window's anchor (minimizer) is the minimum hash of its word n-grams. Identical windows share an
anchor and adjacent windows usually do, so a text splits into passages with one anchor each. A
passage whose anchor occurs only once cannot be a duplicate, so its text is not shuffled. The rest
are partitioned into shards by anchor. Each shard indexes its distinct passages in corpus order,
queries the index with all its passages, and reports where the matching statistics against earlier
text cover a full window. Hashes are only used for partitioning; matching compares the actual words.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from fareloom.llm.arrays import (
    lengths_to_offsets,
    interval_mask,
    mix_hash,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_start_mask,
    ngram_hashes,
    find_true_runs,
)
from fareloom.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_aggregate,
    let,
    stored,
)
from fareloom.llm.fm_index import FMIndex
from fareloom.llm.tasks import Columns, iter_chunks, map_chunks, map_groups
from fareloom.llm.words import Words, split_words
from fareloom.operators.joins import broadcast_if_small

ANCHOR_WORDS = 8
# A longer anchor includes the context around a frequent phrase, which separates its occurrences.
HOT_ANCHOR_WORDS = 16
MAX_WINDOWS_PER_PASSAGE = 64
PASSAGES_PER_SEARCH = 8_000
# Passages are deduplicated map-side in batches of this much text. If a passage occurs more than
# MAX_COPIES_PER_BATCH times in a batch, only its first copy is shuffled to its shard.
BATCH_BYTES = 16 << 20
MAX_COPIES_PER_BATCH = 4

POSITION_KEY = [*DOCUMENT_KEY, "start"]
_SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int"
_PASSAGE_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, text string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    shard_words: int = 500_000,
    crowd_limit: int = 2_000,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Windows are evaluated on the original input. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``text`` (the remaining words joined by single spaces) and ``removed`` (half-open intervals of
    word indices) for every row.

    ``shard_words`` is the target number of words per shard. An anchor with more than
    ``crowd_limit`` passages is a hot key that would skew its shard, so its passages are
    re-segmented with longer anchors. Any that are still hot are exploded into windows, which are
    distributed across the cluster and compared individually. Neither parameter affects the result.

    Null and empty texts have no words. Rows with the same id are ordered by text hash, and rows
    with the same id and text each get the result that a single copy would. Rows with a null id are
    unordered, so they neither lose words nor count as earlier occurrences.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_keyed_texts(documents)
    passages = stored(
        _find_candidate_passages(texts.filter(col("doc_id").isNotNull()), window)
    )
    duplicate_spans = stored(
        _spans_by_document(
            _find_repeated_intervals(passages, window, shard_words, crowd_limit)
        )
    )
    return map_chunks(
        texts.join(duplicate_spans, DOCUMENT_KEY, "left"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string, "
        "removed array<struct<start: int, end: int>>",
    )


def find_anchored_passages(
    words: Words, window: int, anchor_words: int = ANCHOR_WORDS
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor of each run of windows sharing an anchor, plus
    whether the anchor recurs within the run, in which case the run may contain its own duplicate.
    """
    anchor_words = min(anchor_words, window)
    ngrams = ngram_hashes(words.hashes(), anchor_words)
    min_hashes, width = ngrams, anchor_words
    while width < window:
        step = min(width - anchor_words + 1, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(0, window_counts)
    positions = concat_ranges(words.bounds[:-1], window_counts)
    anchors = min_hashes[positions]
    is_run_start = run_start_mask(anchors) | (starts == 0)
    run_starts = np.flatnonzero(is_run_start)
    passages_per_run = -(
        -np.diff(run_starts, append=len(starts)) // MAX_WINDOWS_PER_PASSAGE
    )
    first_window = np.repeat(
        run_starts, passages_per_run
    ) + MAX_WINDOWS_PER_PASSAGE * concat_ranges(0, passages_per_run)
    text_indices = (
        np.searchsorted(lengths_to_offsets(window_counts), first_window, "right") - 1
    )
    ends = starts[first_window] + np.diff(first_window, append=len(starts)) + window - 1
    anchor_recurs = (ngrams[positions - 1] == anchors) & ~is_run_start
    has_recurrence = reduce_rows(
        np.logical_or, anchor_recurs, np.append(first_window, len(starts))
    )
    return (
        text_indices,
        starts[first_window],
        ends,
        anchors[first_window].view(np.int64),
        has_recurrence,
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    count_anchors, cut = (
        partial(func, window=window)
        for func in (_count_anchors, _extract_marked_passages)
    )
    anchors = map_chunks(
        texts, count_anchors, f"{_SPAN_SCHEMA}, key long, copies int", BATCH_BYTES
    )
    anchor_counts = anchors.withColumn(
        "copies", F.sum("copies").over(Window.partitionBy("key"))
    )
    candidate_spans = stored(
        _spans_by_document(anchor_counts.filter(col("copies") > 1))
    )
    candidate_texts = texts.dropDuplicates(DOCUMENT_KEY).join(
        candidate_spans, DOCUMENT_KEY
    )
    return map_chunks(
        candidate_texts,
        partial(_extract_passages, cut=cut),
        _PASSAGE_SCHEMA,
        BATCH_BYTES,
    )


def _spans_by_document(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _count_anchors(batch: pa.RecordBatch, window: int) -> Columns:
    """Return each passage with the number of passages in the batch that share its anchor.

    One passage per anchor is keyed by that anchor, so counts can be summed across batches. The
    others are already known to share it and get salted keys, so that hot anchors cause no skew.
    """
    chunk_results = []
    for rows in iter_chunks(batch["text"]):
        text_indices, *rest = find_anchored_passages(
            split_words(batch["text"][rows]), window
        )
        chunk_results.append((text_indices + rows.start, *rest))
    text_indices, starts, ends, anchors, has_recurrence = map(
        np.concatenate, zip(*chunk_results)
    )
    codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
    ids, hashes = (batch[name].to_numpy()[text_indices] for name in DOCUMENT_KEY)
    salted_keys = mix_hash(mix_hash(ids ^ hashes).view(np.int64) + starts).view(
        np.int64
    )
    keys = np.where(_first_occurrence_mask(codes), anchors, salted_keys)
    return ids, hashes, starts, ends, keys, np.bincount(codes)[codes] + has_recurrence


def _extract_passages(
    batch: pa.RecordBatch, cut: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> Columns:
    """Extract passages with ``cut``, setting ``text`` to null on excess duplicates."""
    parts = [cut(batch[rows]) for rows in iter_chunks(batch["text"])]
    passages = _sort_by_position(pa.concat_batches(parts))
    codes = passages["text"].dictionary_encode().indices.to_numpy()
    keep_text = _first_occurrence_mask(codes) | (
        np.bincount(codes)[codes] <= MAX_COPIES_PER_BATCH
    )
    return *passages.columns[:-1], pc.if_else(keep_text, passages["text"], None)


def _extract_marked_passages(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    passages = find_anchored_passages(words, window)
    is_candidate = np.isin(
        words.bounds[passages[0]] + passages[1], _span_bounds(chunk, words)[0]
    )
    return _build_passage_batch(
        chunk, words, tuple(values[is_candidate] for values in passages)
    )


def _resegment_passages(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    subpassages = find_anchored_passages(words, window, HOT_ANCHOR_WORDS)
    return _build_passage_batch(
        chunk, words, subpassages, chunk["start"].to_numpy()[subpassages[0]]
    )


def _build_passage_batch(
    chunk: pa.RecordBatch,
    words: Words,
    passages: tuple[np.ndarray, ...],
    offsets: np.ndarray | int = 0,
) -> pa.RecordBatch:
    text_indices, starts, ends, anchors, _ = passages
    word_indices = concat_ranges(words.bounds[text_indices] + starts, ends - starts)
    return pa.record_batch(
        {name: chunk[name].take(text_indices) for name in DOCUMENT_KEY}
        | {"start": offsets + starts, "end": offsets + ends, "anchor": anchors}
        | {"text": words.joined(word_indices, lengths_to_offsets(ends - starts))}
    )


def _find_repeated_intervals(
    passages: DataFrame, window: int, shard_words: int, crowd_limit: int
) -> DataFrame:
    """Return the word intervals covered by repeated windows. Intervals may overlap."""
    cold_df, hot_df = _split_by_hot_anchor(passages, crowd_limit)
    resegment = partial(
        _extract_passages, cut=partial(_resegment_passages, window=window)
    )
    subpassages = stored(
        map_chunks(hot_df, resegment, _PASSAGE_SCHEMA, BATCH_BYTES // 4)
    )
    cold_subpassages, hot_df = _split_by_hot_anchor(subpassages, crowd_limit)
    known_duplicates = (
        passages.union(subpassages)
        .filter(col("text").isNull())
        .select(*POSITION_KEY, "end")
    )
    shardable_df = cold_df.union(cold_subpassages)
    total_words = shardable_df.agg(F.sum(col("end") - col("start"))).first()[0] or 1
    num_shards = math.ceil(total_words / shard_words)
    shard = pmod(xxhash64("anchor"), num_shards).cast("int").alias("shard")
    sharded_df = shardable_df.select(*POSITION_KEY, "text", shard)
    # Shards are similar in size, so round-robin assignment balances tasks better than hashing.
    shuffle_partitions = int(
        passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sharded_df = sharded_df.repartitionById(
        min(num_shards, shuffle_partitions), "shard"
    )
    shard_matches = map_groups(
        sharded_df, ["shard"], partial(_search_shard, window=window), _SPAN_SCHEMA
    )
    return shard_matches.union(known_duplicates).union(
        _find_repeated_windows(hot_df, window)
    )


def _split_by_hot_anchor(passages: DataFrame, crowd_limit: int) -> list[DataFrame]:
    """Split passages with non-null text into those whose anchor fits a shard and the hot ones."""
    non_null_df = passages.filter(col("text").isNotNull())
    hot_anchors = (
        non_null_df.groupBy("anchor").count().filter(col("count") > crowd_limit)
    )
    hot_anchors = broadcast_if_small(stored(hot_anchors.select("anchor")))
    return [
        non_null_df.join(hot_anchors, "anchor", how)
        for how in ("left_anti", "left_semi")
    ]


def _search_shard(passages: pa.RecordBatch, window: int) -> Columns:
    passages = _sort_by_position(passages)
    encoded = passages["text"].dictionary_encode()
    words = split_words(encoded.dictionary)
    symbols, _ = words.numbered()
    index = FMIndex(symbols, words.bounds)

    # A first occurrence may only match indexed text before the current word. All later copies come
    # after the entire first occurrence, so they share a single query.
    codes = encoded.indices.to_numpy()
    queries, query_ids = np.unique(
        2 * codes + _first_occurrence_mask(codes), return_inverse=True
    )
    codes, is_first = np.divmod(queries, 2)
    starts = words.bounds[codes]
    lengths = words.counts[codes]
    match_lengths = []
    for batch_start in range(0, len(codes), PASSAGES_PER_SEARCH):
        rows = slice(batch_start, batch_start + PASSAGES_PER_SEARCH)
        positions = concat_ranges(starts[rows], lengths[rows])
        bounds = lengths_to_offsets(lengths[rows])
        word_query_ids = batch_start + offsets_to_row_indices(bounds)
        limits = np.where(
            is_first[word_query_ids],
            positions,
            starts[word_query_ids] + lengths[word_query_ids],
        )
        match_lengths.append(
            index.matching_statistics(symbols[positions], bounds, limits)
        )

    matches = np.flatnonzero(np.concatenate(match_lengths) >= window)
    is_repeated = interval_mask(matches, matches + window, lengths.sum())
    span_query_ids, span_starts, span_ends = find_true_runs(
        is_repeated, lengths_to_offsets(lengths)
    )
    span_counts = np.bincount(span_query_ids, minlength=len(queries))
    span_indices = concat_ranges(
        lengths_to_offsets(span_counts)[query_ids], span_counts[query_ids]
    )
    ids, hashes, offsets = (
        passages[name].to_numpy().repeat(span_counts[query_ids])
        for name in POSITION_KEY
    )
    return (
        ids,
        hashes,
        offsets + span_starts[span_indices],
        offsets + span_ends[span_indices],
    )


def _find_repeated_windows(passages: DataFrame, window: int) -> DataFrame:
    """Return the span of every window except the first occurrence of each word sequence."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - window + 1)
        return transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, window))
        )

    ngrams = posexplode(let(split("text", " "), build_ngrams)).alias(
        "offset", "wording"
    )
    position = struct(*DOCUMENT_KEY, (col("start") + col("offset")).alias("start"))
    windows = passages.select(*POSITION_KEY, ngrams).select(
        "wording", position.alias("place")
    )
    first_occurrences = windows.groupBy("wording").agg(F.min("place").alias("first"))
    return (
        join_aggregate(windows, first_occurrences, "wording")
        .filter(col("place") > col("first"))
        .select("place.*", (col("place.start") + window).alias("end"))
    )


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    is_removed = interval_mask(*_span_bounds(chunk, words), len(words))
    kept_indices = np.flatnonzero(~is_removed)
    kept_bounds = np.searchsorted(kept_indices, words.bounds)
    text_indices, *endpoints = find_true_runs(is_removed, words.bounds)
    intervals = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(chunk) + 1)),
        pa.StructArray.from_arrays(
            [values.astype(np.int32) for values in endpoints], ["start", "end"]
        ),
    )
    n_removed = words.counts - np.diff(kept_bounds)
    return (
        chunk["doc_id"],
        words.counts,
        n_removed,
        words.joined(kept_indices, kept_bounds),
        intervals,
    )


def _span_bounds(chunk: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of ``spans`` as word offsets from the start of the chunk."""
    counts = pc.list_value_length(chunk["spans"]).fill_null(0).to_numpy()
    spans = chunk["spans"].flatten()
    text_starts = np.repeat(words.bounds[:-1], counts)
    return tuple(
        text_starts + spans.field(name).to_numpy() for name in ("start", "end")
    )


def _sort_by_position(passages: pa.RecordBatch) -> pa.RecordBatch:
    return passages.sort_by([(name, "ascending") for name in POSITION_KEY])


def _first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code. Codes must be assigned in order of appearance."""
    return run_start_mask(np.maximum.accumulate(codes))
