"""Derive metadata and plain-text conversion records from WARC response records.

Records are converted within their input partition, without a shuffle. Record ids are derived
deterministically from the source and dates are copied from it, so task retries write identical
bytes.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from fareloom.llm.html_text import Page, parse_page
from fareloom.llm.tasks import Columns, iter_chunks, map_batches
from fareloom.llm.warc_format import (
    RECORD_END,
    MalformedRecord,
    Message,
    decoded_payload,
    digest,
    digest_matches,
    new_record,
    parse_record,
    parse_response,
    read_records,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")
GZIP_MAGIC = b"\x1f\x8b"
RECORDS_PER_BATCH = 256


class Derivative(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    concurrent_to: str | None = None
    target_uri: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    source_intact: bool | None = None
    block_digest: str | None = None
    content_length: int | None = None
    record: bytes | None = None
    problem: str | None = None


_SCHEMA = """warc_type string, record_id string, refers_to string, concurrent_to string,
    target_uri string, source_block_digest string, source_payload_digest string,
    source_intact boolean, block_digest string, content_length long, record binary,
    problem string"""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``archive``, ``record`` and ``problem`` columns.

    Each task loads one file at a time, and Spark limits a file to 2 GB. If a file is corrupt,
    reading it stops with a row that has a null ``record`` and the error in ``problem``.
    """

    def split_records(batch: pa.RecordBatch) -> Iterator[Columns]:
        for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for rows in batched(
                _read_file_records(content.as_buffer()), RECORDS_PER_BATCH
            ):
                yield [file_path] * len(rows), *map(list, zip(*rows))

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files_df, split_records, "archive string, record binary, problem string"
    )


def build_derivatives(records: DataFrame, key: str = "archive") -> DataFrame:
    """Build a ``metadata`` record per response, plus a ``conversion`` record for text responses.

    ``records`` holds raw WARC records in its ``record`` column. The output is the ``key`` column
    followed by the fields of ``Derivative``. Both derived records reference the response's id, URI
    and date, and the metadata record also references the conversion. Its JSON block preserves all
    WARC and HTTP headers of the source, along with its digests, title, meta tags and links. Missing
    digests are computed; ``source_intact`` reports whether the declared block digest matches.

    Other record types are skipped. A null or malformed record yields one row with only ``problem``
    set. A response with an unreadable payload yields its metadata record with ``problem`` set. An
    empty page yields an empty conversion, and duplicate records yield identical duplicate rows.
    """

    def convert_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch["record"]):
            indexed = enumerate(batch["record"][chunk].to_pylist(), chunk.start)
            rows = [
                (i, *fields)
                for i, data in indexed
                for fields in derive_records(data or b"")
            ]
            if rows:
                source_indices, *columns = map(list, zip(*rows))
                yield batch["key"].take(source_indices), *columns

    source_df = records.select(col(key).alias("key"), col("record").cast("binary"))
    key_name = f"source_{key}" if key.lower() in Derivative._fields else key
    return map_batches(
        source_df, convert_batch, f"`{key_name}` {source_df.dtypes[0][1]}, {_SCHEMA}"
    )


def write_archives(derivatives: DataFrame, path: str) -> None:
    """Write gzipped WARC files to a new directory, partitioned by record type."""
    trimmed_record = substring("record", 1, length("record") - len(RECORD_END)).cast(
        "string"
    )
    records = derivatives.filter(col("record").isNotNull()).select(
        "warc_type", trimmed_record
    )
    writer = records.write.mode("errorifexists").partitionBy("warc_type")
    writer.text(path, compression="gzip", lineSep=RECORD_END.decode())


def derive_records(data: bytes) -> list[Derivative]:
    """Return the ``build_derivatives`` output rows for a single WARC record."""
    try:
        source = parse_record(data)
    except MalformedRecord as error:
        return [Derivative(problem=str(error))]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    response, page, error_message = None, None, None
    try:
        response = parse_response(source.body)
        page = _extract_page(response)
    except MalformedRecord as error:
        error_message = str(error)

    declared_digest = source.get("WARC-Block-Digest")
    payload = (response or source).body
    base = Derivative(
        refers_to=source.get("WARC-Record-ID"),
        target_uri=source.get("WARC-Target-URI"),
        source_block_digest=declared_digest or digest(source.body),
        source_payload_digest=source.get("WARC-Payload-Digest") or digest(payload),
        source_intact=digest_matches(declared_digest, source.body),
        problem=error_message,
    )
    conversions = []
    if page is not None:
        text = "\n".join(filter(None, [page.title, page.text]))
        conversions = [
            _build_derivative(
                source, base, "conversion", "text/plain; charset=utf-8", text
            )
        ]
        base = base._replace(concurrent_to=conversions[0].record_id)
    envelope = json.dumps(
        _build_wat_envelope(source, base, response, page), ensure_ascii=False
    )
    return [
        _build_derivative(source, base, "metadata", "application/json", envelope),
        *conversions,
    ]


def _read_file_records(content: pa.Buffer) -> Iterator[tuple[bytes | None, str | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for record in read_records(stream):
            yield record.as_record(), None
    except (MalformedRecord, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, str(error)


def _extract_page(response: Message) -> Page | None:
    media_type = (
        (response.get("Content-Type") or "text/html").partition(";")[0].strip().lower()
    )
    if media_type in HTML_TYPES:
        return parse_page(decoded_payload(response))
    return Page(text=decoded_payload(response)) if media_type == "text/plain" else None


def _build_derivative(
    source: Message, base: Derivative, warc_type: str, content_type: str, text: str
) -> Derivative:
    date = source.get("WARC-Date")
    id_seed = f"{warc_type} {base.refers_to} {base.target_uri} {date} {base.source_block_digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, id_seed).urn}>"
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": base.target_uri,
        "WARC-Refers-To": base.refers_to,
        "WARC-Concurrent-To": base.concurrent_to,
        "Content-Type": content_type,
    }
    record = new_record(fields, text.encode())
    return base._replace(
        warc_type=warc_type,
        record_id=record_id,
        block_digest=record.get("WARC-Block-Digest"),
        content_length=len(record.body),
        record=record.as_record(),
    )


def _build_wat_envelope(
    source: Message, base: Derivative, response: Message | None, page: Page | None
) -> dict:
    """Build the metadata envelope for a response, using the keys that WAT readers expect."""
    payload = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest": base.source_block_digest,
    }
    if response is not None:
        status = dict(
            zip(["Version", "Status", "Reason"], response.first_line.split(None, 2))
        )
        http_metadata = payload["HTTP-Response-Metadata"] = {
            "Response-Message": status,
            "Headers": response.field_map(),
            "Entity-Length": len(response.body),
            "Entity-Digest": base.source_payload_digest,
        }
        if page is not None:
            head = {"Title": page.title, "Metas": page.metas}
            http_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    headers = source.field_map()
    return {
        "Envelope": {
            "Format": "WARC",
            "WARC-Header-Metadata": headers,
            "Payload-Metadata": payload,
        }
    }
