"""Near-duplicate detection with SimHash, using exact, tiled Hamming distance comparisons.

Fingerprints within Hamming distance ``r`` match on all but at most ``r`` of their bit blocks. They
are therefore hashed into cells (buckets) by each combination of matching blocks, which avoids an
all-pairs comparison without missing any pair. Each cell is sorted by popcount and split into tiles.
Two tiles are compared with XOR and popcount, unless their popcounts are too far apart for a match.
Fingerprints are deduplicated first, oversized cells are split across tasks, and each task emits
only a spanning forest of the edges it found.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fareloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from fareloom.llm.components import connected_components, union_components
from fareloom.llm.corpus import (
    DOCUMENT_KEY,
    filter_by_document_key,
    document_key_columns,
    join_aggregate,
    stored,
)
from fareloom.llm.tasks import Columns, map_groups, text_column
from fareloom.llm.words import split_words
from fareloom.operators.joins import join_back

FINGERPRINT_BITS = 64
HASH_SEED = 42
TILE_ROWS = 256
MAX_TABLES = 64
# A cell is split once it exceeds its target row count by this factor.
CELL_OVERFLOW_FACTOR = 4

_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. ``cell_rows`` controls the work per task and
    never affects the result. Null and empty texts have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved. Rows with a null id are matched too; a component of only
    such rows has a null ``component_id``.
    """
    clustered_df = _with_representatives(
        documents, shingle_words, max_distance, cell_rows
    )
    return clustered_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one unmodified row from each component found by ``simhash_components``.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash and then,
    for rows with the same id and text, by the remaining columns. Only those rows are grouped; the
    rest avoid a shuffle as long as the set of duplicate keys is small enough to broadcast.
    """
    duplicate_keys = stored(
        _with_representatives(documents, shingle_words, max_distance, cell_rows)
        .groupBy(
            *DOCUMENT_KEY, (_representative_sort_key() == col("leader")).alias("leads")
        )
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    unique_representatives = filter_by_document_key(
        documents, duplicate_keys, keep=False
    )
    tied_keys = duplicate_keys.filter("leads")
    if tied_keys.isEmpty():
        return unique_representatives
    return unique_representatives.union(
        _drop_exact_duplicates(filter_by_document_key(documents, tied_keys, keep=True))
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lower-cased first. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_indices = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.bounds[1:][text_indices])
    data = words.data.tobytes()
    spans = zip(words.offsets[starts].tolist(), (words.offsets[ends] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges between the distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    num_fingerprints = distinct_df.count()
    masks = table_masks(num_fingerprints, max_distance, cell_rows)
    cells_per_table = max(1, math.ceil(num_fingerprints / cell_rows))
    cells = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(cells_per_table))
        + table * cells_per_table
        for table, mask in enumerate(masks)
    ]
    bucketed_df = distinct_df.select(
        "fingerprint", explode(array(*cells)).alias("cell")
    )

    required_parts = ceil(count("*") / (CELL_OVERFLOW_FACTOR * cell_rows))
    skewed_cells = (
        bucketed_df.groupBy("cell")
        .agg(required_parts.alias("parts"))
        .filter(col("parts") > 1)
    )
    num_parts = coalesce("parts", lit(1))
    salted_df = (
        join_back(bucketed_df, skewed_cells, ["cell"], "left")
        .withColumn("own", pmod(xxhash64("fingerprint", "cell"), num_parts))
        .withColumn("other", explode(sequence(lit(0), num_parts - 1)))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .select("cell", "low", "high", "fingerprint")
    )
    build_forest = partial(_spanning_forest, max_distance=max_distance)
    return map_groups(
        salted_df, ["cell", "low", "high"], build_forest, "one long, another long"
    )


def tile_pairs(
    popcounts: np.ndarray, max_distance: int
) -> Iterator[tuple[slice, slice]]:
    """Yield the tile pairs that may contain a match, given ``popcounts`` in ascending order."""
    tiles = [
        slice(start, start + TILE_ROWS) for start in range(0, len(popcounts), TILE_ROWS)
    ]
    for i, left_tile in enumerate(tiles):
        max_popcount = int(popcounts[left_tile][-1]) + max_distance
        for right_tile in tiles[i:]:
            if popcounts[right_tile.start] > max_popcount:
                break
            yield left_tile, right_tile


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's document key, fingerprint and component representative (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"Shingles need a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}"
        )
    compute_fingerprints = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = text_column(documents.sparkSession, compute_fingerprints, "long")
    hashed_df = stored(
        documents.select(*document_key_columns(), fingerprint.alias("fingerprint"))
    )
    distinct_df = stored(hashed_df.select("fingerprint").distinct())
    roots = connected_components(
        link_fingerprints(distinct_df, max_distance, cell_rows)
    )
    clustered_df = hashed_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered_df = clustered_df.withColumn("root", coalesce("root", "fingerprint"))
    representatives = clustered_df.groupBy("root").agg(
        F.min(_representative_sort_key()).alias("leader")
    )
    return join_aggregate(clustered_df, representatives, "root")


def _drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    row = struct("*")
    first_row = min_by(row, row.dropFields("text").cast("string")).alias("row")
    return (
        documents.groupBy(struct(*document_key_columns()).alias("identity"))
        .agg(first_row)
        .select("row.*")
    )


def _representative_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)


def table_masks(num_fingerprints: int, max_distance: int, cell_rows: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match on at least one.

    More blocks give wider masks but more tables, so use the fewest that keep the cells small.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        >> (FINGERPRINT_BITS // num_blocks * (num_blocks - max_distance))
        > cell_rows
        and math.comb(num_blocks + 1, max_distance) <= MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _spanning_forest(cell: pa.RecordBatch, max_distance: int) -> Columns:
    values = cell["fingerprint"].to_numpy().view(np.uint64)
    values = values[np.lexsort([values, np.bitwise_count(values)])]
    nodes, node_indices = np.unique(values.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    for left_tile, right_tile in tile_pairs(np.bitwise_count(values), max_distance):
        is_match = (
            np.bitwise_count(values[left_tile, None] ^ values[right_tile])
            <= max_distance
        )
        left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        union_components(
            roots, node_indices[left_tile][left], node_indices[right_tile][right]
        )
    has_parent = roots != np.arange(len(roots))
    return nodes[has_parent], nodes[roots[has_parent]]
