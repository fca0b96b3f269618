"""Test every query and stage on nulls, empty and long texts, duplicate rows and column name conflicts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES
from fareloom.llm import queries
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_same_rows, collect_rows, run_concurrently

ITEM = generate_text("item", 30)
FIRST = generate_text("first", 40)
LONG = generate_text("long", 120_000)
DUPLICATE_TEXTS = [generate_text("one twin", 30), generate_text("other twin", 30)]
DOCUMENTS = [
    (1, FIRST, "north"),
    (1, FIRST, "north"),
    (2, FIRST, None),
    (None, FIRST, "north"),
    (3, None, "north"),
    (4, "", None),
    (5, "12 + 34", "south"),
    (6, f"{LONG} {ITEM}", "north"),
    *((7, text, "north") for text in DUPLICATE_TEXTS),
    (None, None, None),
]
IDS = [doc_id for doc_id, _, _ in DOCUMENTS]
CONFLICTING_COLUMNS = """text_hash score label quality toxic identity verdict row leader words stratum line key
    id fingerprint n_words prediction leaked_doc_id listed_doc_id spans removed a.b""".split()

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
        queries.quality_scores,
        queries.document_languages,
        queries.token_digests,
        queries.toxicity_scores,
    )
}


def run_all_queries_and_stages(spark, source_dir, documents, labels, items):
    def write_table(name, records, schema):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in records], schema
        )
        for extra_col in (
            column for column in CONFLICTING_COLUMNS if column not in schema.names
        ):
            table = table.append_column(
                extra_col, pa.array([extra_col] * len(table), pa.string())
            )
        pq.write_table(table, source_dir / f"{name}.parquet")

    write_table("documents", documents, DOCUMENT_SCHEMA)
    write_table(
        "labels",
        labels,
        pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    )
    write_table("benchmark", items, pa.schema({"item_id": "int64", "text": "string"}))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    query_calls = {
        name: (query, spark, str(source_dir)) for name, query in QUERIES.items()
    }
    return run_concurrently(
        query_calls
        | {name: (stage, spark, docs, str(source_dir)) for name, stage in STAGES}
    )


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (3, 0, 1),
        (4, None, None),
        (None, 1, 1),
        (7, 0, 1),
        (99, 1, 1),
    ]
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, None),
        (3, ""),
        (None, generate_text("unused", 20)),
    ]
    return run_all_queries_and_stages(
        spark, tmp_path_factory.mktemp("odd"), DOCUMENTS, labels, items
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return run_all_queries_and_stages(
        spark, tmp_path_factory.mktemp("empty"), [], [], []
    )


@pytest.mark.parametrize("name", [*QUERIES, *dict(STAGES)])
def test_empty_input_returns_no_rows_and_same_columns(odd, empty, name):
    assert len(empty[name].result()) == 0
    assert empty[name].result().column_names == odd[name].result().column_names


@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        ("quality_verdicts", "n_words", [40, 40, 40, 40, 0, 0, 3, 120_030, 30, 30, 0]),
        ("quality_verdicts", "kept", [*[True] * 4, *[False] * 3, *[True] * 3, False]),
        ("repeated_passages", "n_removed", [0, 0, 40, *[0] * 8]),
        ("benchmark_leaks", "item_ids", [*[[]] * 7, [1], [], [], []]),
        ("near_duplicate_groups", "component_id", [1, 1, 1, 1, 3, 3, 5, 6, 7, 7, 3]),
        (
            "deduplicated_lines",
            "text",
            [FIRST, FIRST, "", *(row[1] for row in DOCUMENTS[3:])],
        ),
        (
            "document_languages",
            "lang_pred",
            [*["north"] * 4, *["und"] * 3, *["north"] * 3, "und"],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_returns_expected_value_for_every_row(odd, name, column, values):
    assert_same_rows(
        collect_rows(odd[name].result(), "doc_id", column),
        zip(IDS, values, strict=True),
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("quality_scores", "score"),
        ("toxicity_scores", "score"),
        ("token_digests", "n_tokens"),
        ("sentencepiece_encoding", "n_tokens"),
    ],
)
def test_identical_texts_get_same_result_and_null_is_treated_as_empty(
    odd, name, column
):
    rows = collect_rows(odd[name].result(), "doc_id", column)
    assert_same_rows([row[:1] for row in rows], zip(IDS))
    assert all(value >= 0 for _, value in rows)
    value_by_id = dict(rows)
    assert value_by_id[1] == value_by_id[2]
    assert value_by_id[3] == value_by_id[4]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [0, 1, 2, 3, 7, 8, 9]),
        ("line_dedup", [0, 1, 3, 4, 5, 6, 7, 8, 9, 10]),
        ("simhash_near_dedup", [0, 4, 6, 7, 8, 9]),
        ("benchmark_decontamination", [0, 1, 2, 3, 4, 5, 6, 8, 9, 10]),
    ],
)
def test_filter_stage_preserves_all_columns_of_retained_rows(odd, name, kept):
    assert odd[name].result().column_names == [
        *DOCUMENT_SCHEMA.names,
        *CONFLICTING_COLUMNS,
    ]
    assert_same_rows(
        collect_rows(odd[name].result()),
        [(*DOCUMENTS[i], *CONFLICTING_COLUMNS) for i in kept],
    )
