"""Detect verbatim and paraphrased benchmark items in a corpus.

Each document passage is compared with each benchmark passage in a latent semantic space. When the
cosine similarity is high, the surrounding words are verified against the full item and its answer.
The context around a short quotation can lower its similarity arbitrarily, so an exact lookup runs
afterwards to catch those leaks. The lookup depends on word order and cannot find reordered items.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from fareloom.llm.arrays import lengths_to_offsets, concat_ranges
from fareloom.llm.corpus import (
    DOCUMENT_KEY,
    filter_by_document_key,
    select_keyed_texts,
    document_key_columns,
    stored,
    sanitize_text,
)
from fareloom.llm.item_lookup import ItemLookup
from fareloom.llm.latent_search import LatentSearch
from fareloom.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from fareloom.llm.overlap import ItemPattern
from fareloom.llm.tasks import ROW_BYTES, Columns, map_chunks
from fareloom.llm.words import Words, split_terms
from fareloom.operators.joins import null_safe_join

SUFFIX_WORDS = 5
MAX_IDS_IN_WARNING = 10
BY_COSINE, BY_LOOKUP = "cosine", "lookup"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for detecting a leak. Shares are fractions of the item's words matched in order.

    All matched words must fall within one window: the length of the item plus its answer, padded on
    each side by 32 words and a quarter of the item's length.
    """

    copied_share: float = 0.8
    """Minimum share that counts as a leak without further evidence."""
    reworded_share: float = 0.5
    """Minimum share that counts as a leak when the item's answer is also present."""
    quoted_words: int = 13
    """Number of consecutive item words that counts as a leak, regardless of item length."""
    min_item_words: int = 8
    """Minimum item length, since shorter items match by chance. A shorter question is searched with
    its answer appended, and skipped if the combined text is still too short."""
    min_cosine: float = 0.5
    """Minimum cosine similarity to an item passage for a passage to be a candidate. Near a
    candidate, the answer plus ``copied_share`` of the item's words is a leak in any word order."""
    min_term_share: float = 0.2
    """Minimum rarity-weighted share of the item passage's terms that a candidate must contain."""

    def pattern(self, words: np.ndarray, answer: np.ndarray) -> ItemPattern:
        """Build a pattern with word-count thresholds from an item's hashed text and answer."""
        min_reworded = _min_words_for_share(self.reworded_share, len(words))
        window_size = len(words) + len(answer) + 2 * (PASSAGE_WORDS + len(words) // 4)
        if len(words) < self.min_item_words:
            words = np.concatenate([words, answer])
            # The answer, alone or with a common word or two, must not count as a paraphrase.
            min_reworded = max(min_reworded + len(answer), self.min_item_words)
        min_copied = _min_words_for_share(self.copied_share, len(words))
        answer = answer if len(answer) else words[-SUFFIX_WORDS:]
        return ItemPattern(
            words, answer, window_size, min_copied, min_reworded, self.quoted_words
        )


class BenchmarkIndex:
    """Word patterns, exact lookup index and latent vectors for one block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        items = items.filter(_is_searchable(items, criteria))
        words = _terms(items, "text")
        answers = _terms(items, "answer")
        self._ids = items["item_id"].combine_chunks()
        self._patterns = list(
            map(criteria.pattern, _hash_words(words), _hash_words(answers))
        )
        self._lookup = (
            ItemLookup(self._patterns, space.rarity) if self._patterns else None
        )

        self._lengths = np.array(
            [len(pattern.words) for pattern in self._patterns], int
        )
        self._reach = np.array([pattern.reach for pattern in self._patterns], int)
        passages = Passages(_get_query_words(items, criteria))
        self._search = LatentSearch(
            passages, space, criteria.min_cosine, criteria.min_term_share
        )

    def leaks(self, chunk: pa.RecordBatch) -> Columns:
        """Return the best match for each (document, leaked item) pair in the chunk."""
        words = split_terms(chunk["text"])
        best_leaks = {}
        found_by = {}
        passages = Passages(words)
        for method, item, start, end in self._candidates(passages, words.bounds):
            pattern = self._patterns[item]
            context = passages.hashes[start:end].tolist()
            match = pattern.best_leak(context)
            if not match and method == BY_COSINE:
                match = pattern.reordered_leak(context)
            if match:
                share, has_answer, offset = match
                row = int(np.searchsorted(words.bounds, start, "right")) - 1
                leak = (
                    share,
                    has_answer,
                    start + offset,
                    min(pattern.reach, len(context) - offset),
                )
                best_leaks[row, item] = max(best_leaks.get((row, item), ()), leak)
                found_by.setdefault((row, item), method)
        rows, items = np.array(list(best_leaks), int).reshape(-1, 2).T
        evidence = ([leak[field] for leak in best_leaks.values()] for field in range(2))
        starts, sizes = (
            np.array([leak[2:] for leak in best_leaks.values()], int).reshape(-1, 2).T
        )
        windows = split_terms(
            words.joined(concat_ranges(starts, sizes), lengths_to_offsets(sizes))
        )
        cosines = self._search.cosines(Passages(windows), items)
        key_columns = (chunk[name].take(rows) for name in DOCUMENT_KEY)
        return (
            *key_columns,
            self._ids.take(items),
            *evidence,
            cosines,
            list(found_by.values()),
        )

    def _candidates(
        self, passages: Passages, offsets: np.ndarray
    ) -> Iterator[tuple[str, int, int, int]]:
        """Yield (search method, item, start, end) for each candidate span, cosine matches first."""
        for span in self._search.spans(passages, offsets, self._lengths, self._reach):
            yield BY_COSINE, *span.tolist()
        for span in (
            self._lookup.spans(passages.hashes, offsets) if self._lookup else ()
        ):
            yield BY_LOOKUP, *span.tolist()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 96,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per (document, leaked item) pair, with the evidence for the match.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; a missing answer defaults to
    the item's last five words. Case and punctuation are ignored. The result has the document key,
    ``item_id``, ``lcs_share``, ``has_answer``, ``cosine`` and ``found_by``, which is ``lookup`` if
    only the exact lookup detected the leak and ``cosine`` otherwise. Items that are too short to
    search trigger a warning; use ``find_skipped_items`` to list them.

    The benchmark is broadcast in blocks of about ``block_bytes``, each with its own latent space.
    Null and empty texts never match, on either side. Duplicate rows count once, null IDs are
    preserved, and an empty benchmark produces no leaks.
    """
    items = _items(benchmark)
    total_bytes = F.sum(octet_length("text") + octet_length("answer") + ROW_BYTES)
    num_blocks = math.ceil((items.agg(total_bytes).first()[0] or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), num_blocks)
    block_leaks = (
        _find_block_leaks(documents, items.filter(block_id == i), criteria, rank)
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, block_leaks)


def find_skipped_items(
    benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the ``item_id``, ``text`` and ``answer`` of the items that ``find_leaks`` skips.

    An item is skipped if its text has no words, or if text and answer together have fewer than
    ``min_item_words``. Null texts and answers become empty strings, and rows are deduplicated.
    """

    def select_skipped(chunk: pa.RecordBatch) -> Columns:
        return chunk.filter(~_is_searchable(pa.table(chunk), criteria)).columns

    items = _items(benchmark)
    return map_chunks(
        items, select_skipped, items.schema.toNullable().toDDL()
    ).distinct()


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the strongest evidence for each row.

    The evidence is the maximum ``lcs_share`` and ``cosine`` (0 if there are no leaks) and
    ``has_answer``, which is true if any leak includes the answer.
    """
    leaks_by_document = leaks.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        *_max_evidence_aggregates(),
    )
    return null_safe_join(
        documents.select(*document_key_columns()),
        leaks_by_document,
        DOCUMENT_KEY,
        "left",
    ).select(
        "doc_id",
        col("lcs_share").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("lcs_share", lit(0.0)).alias("lcs_share"),
        coalesce("cosine", lit(0.0)).alias("cosine"),
        coalesce("has_answer", lit(False)).alias("has_answer"),
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents that appear in ``leaks`` and return the other rows unchanged."""
    return filter_by_document_key(documents, leaks, keep=False)


def _items(benchmark: DataFrame) -> DataFrame:
    raw_answer = col("answer") if "answer" in benchmark.columns else lit(None)
    answer = sanitize_text(raw_answer.cast("string"))
    return benchmark.select(
        "item_id", sanitize_text().alias("text"), answer.alias("answer")
    )


def _find_block_leaks(
    documents: DataFrame, items: DataFrame, criteria: LeakCriteria, rank: int
) -> DataFrame:
    block = items.distinct().toArrow()
    if (
        skipped_ids := block["item_id"]
        .filter(~_is_searchable(block, criteria))
        .to_pylist()
    ):
        warnings.warn(
            f"Benchmark items too short to be searched: {len(skipped_ids)}, such as "
            f"{skipped_ids[:MAX_IDS_IN_WARNING]}. unsearched_items lists them all."
        )
    index = BenchmarkIndex(block, fit_latent_space(documents, items, rank), criteria)
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
    leaks = map_chunks(
        select_keyed_texts(documents),
        lambda chunk: broadcast_index.value.leaks(chunk),
        f"doc_id long, text_hash long, item_id {dict(items.dtypes)['item_id']}, "
        "lcs_share double, has_answer boolean, cosine double, found_by string",
    )
    found_by = F.min("found_by").alias("found_by")
    leaks = stored(
        leaks.groupBy(*DOCUMENT_KEY, "item_id").agg(
            *_max_evidence_aggregates(), found_by
        )
    )
    broadcast_index.destroy()
    return leaks


def _max_evidence_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("lcs_share", "has_answer", "cosine")]


def _terms(items: pa.Table, column: str) -> Words:
    return split_terms(items[column].combine_chunks())


def _get_query_words(items: pa.Table, criteria: LeakCriteria) -> Words:
    """Tokenize each item's text, appending the answer if the text has some words but too few."""
    word_counts = _terms(items, "text").counts
    is_short = (word_counts > 0) & (word_counts < criteria.min_item_words)
    texts, answers = (items[name].combine_chunks() for name in ("text", "answer"))
    with_answers = pc.binary_join_element_wise(
        texts, answers, pa.scalar(" ", texts.type)
    )
    return split_terms(pc.if_else(is_short, with_answers, texts))


def _is_searchable(items: pa.Table, criteria: LeakCriteria) -> np.ndarray:
    return _get_query_words(items, criteria).counts >= max(criteria.min_item_words, 1)


def _hash_words(words: Words) -> list[np.ndarray]:
    hashes = words.hashes()
    return [hashes[start:end] for start, end in pairwise(words.bounds)]


def _min_words_for_share(share: float, num_words: int) -> int:
    """Return the smallest word count (at least 1) that reaches ``share`` of ``num_words``."""
    return int(np.searchsorted(np.arange(1, num_words + 1) / num_words, share)) + 1
