"""End-to-end test that each stage's filtering is reflected in the pipeline output."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, collect_rows


def test_pipeline_applies_every_filter_stage(spark, tmp_path):
    original_text, other_text, footer, benchmark_item = (
        generate_text(seed, 60) for seed in range(4)
    )
    south_text = generate_text(9, 60, "south")
    texts = [
        f"{original_text}\n{footer}",
        f"{other_text}\n{footer}!",
        south_text,
        "404 - 500",
        south_text,
        f"{original_text} {footer}".upper(),
        f"{generate_text(5, 80)} {benchmark_item} {generate_text(6, 80)}",
    ]
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["south" if text == south_text else "north" for text in texts],
        "n_chars": map(len, texts),
    }
    columns = {name: list(values) for name, values in columns.items()}
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    expected = [
        sha256(text.encode()).hexdigest() for text in (texts[0], other_text, south_text)
    ]
    assert_same_rows(
        collect_rows(encoded, "doc_id", "decoded_sha256"), enumerate(expected)
    )
