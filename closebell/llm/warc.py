"""Build web archive derivatives: a metadata (WAT) and a plain-text (WET) record per response.

Each derived record references its response in ``WARC-Refers-To``. Record ids are generated
deterministically from the response id, so a retried task writes identical bytes.
"""

import codecs
import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from closebell.llm.html_text import Page, parse_page
from closebell.llm.texts import (
    CHUNK_BYTES,
    map_chunks,
    use_small_batches,
    expand_struct,
)
from closebell.llm.warc_files import read_file_records
from closebell.llm.warc_records import (
    RECORD_END,
    Message,
    CorruptRecordError,
    digest,
    verify_digest,
    dechunk_body,
    format_record,
    parse_record,
    decompress_body,
)

_DERIVATIVES_TYPE = pa.list_(
    pa.struct(
        {
            "warc_type": pa.string(),
            "record_id": pa.string(),
            "refers_to": pa.string(),
            "target_uri": pa.string(),
            "block_digest": pa.string(),
            "source_block_digest": pa.string(),
            "source_payload_digest": pa.string(),
            "source_intact": pa.bool_(),
            "problem": pa.string(),
            "record": pa.binary(),
        }
    )
)
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE
)
_CHARSET_SNIFF_BYTES = 1024
_RAW_RECORDS_SCHEMA = pa.schema({"path": pa.string(), "record": pa.binary()})


def derive_records(records_df: DataFrame) -> DataFrame:
    """Replace each response in the binary ``record`` column with its derivatives. No shuffle.

    Every response produces a row with ``warc_type`` ``metadata``, whose JSON block contains all
    WARC and HTTP headers, the digests, and the page's title, meta tags and links. A successful HTML
    or plain-text response of any length, even empty, also produces a ``conversion`` row. Each row
    has the new ``record`` with its ``record_id``, ``refers_to``, ``target_uri`` and
    ``block_digest``; ``source_block_digest`` and ``source_payload_digest``, computed if not
    declared; and ``source_intact``, whether the declared digests match (null if there are none).

    ``problem`` holds the error message for an unreadable body. A null or corrupt record produces
    one row with only ``problem`` set; other record types are dropped. Duplicate responses are not
    deduplicated. Other input columns are preserved unless they share a name with an output column.
    """

    def derive(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [build_derivatives(record) for record in chunk.to_pylist()],
            _DERIVATIVES_TYPE,
        )

    result_type = from_arrow_type(_DERIVATIVES_TYPE).simpleString()
    derived = map_chunks(F.col("record").cast("binary"), lambda: derive, result_type)
    return expand_struct(records_df, F.explode(derived))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under a path into rows of ``path`` and ``record``.

    A task holds one raw file in memory and decompresses it record by record. A corrupt or truncated
    gzip member produces a null ``record``; the other members are read normally.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for chunk in _iter_chunks(read_file_records(content.as_buffer())):
                    yield pa.record_batch(
                        [[file_path] * len(chunk), chunk], _RAW_RECORDS_SCHEMA
                    )

    use_small_batches()
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "content").mapInArrow(
        extract_records, "path string, record binary"
    )


def write_derivatives(derivatives_df: DataFrame, path: str) -> None:
    """Write gzipped files: WAT to ``warc_type=metadata``, WET to ``warc_type=conversion``."""
    body = F.substring("record", 1, F.octet_length("record") - len(RECORD_END)).cast(
        "string"
    )
    output_df = derivatives_df.where(F.col("record").isNotNull()).select(
        "warc_type", body.alias("value")
    )
    output_df.write.partitionBy("warc_type").text(path, "gzip", RECORD_END.decode())


def build_derivatives(data: bytes | None) -> list[dict]:
    try:
        source = parse_record(data)
    except CorruptRecordError as error:
        return [{"problem": str(error)}]
    warc_headers = source.by_name()
    if warc_headers.get("warc-type", "").lower() != "response":
        return []
    if not warc_headers.get("warc-record-id"):
        return [{"problem": "no WARC-Record-ID"}]

    is_http = source.body.startswith(b"HTTP/")
    http = Message.parse(source.body) if is_http else Message("", [], source.body)
    http_headers = http.by_name()
    payload = dechunk_body(http.body, http_headers)
    version, status, reason = [*http.first_line.split(" ", 2), "", ""][:3]
    common_fields = _provenance_fields(warc_headers, source.body, http.body, payload)
    try:
        page = _parse_page(payload, http_headers) if status.startswith("2") else None
    except CorruptRecordError as error:
        page, common_fields["problem"] = None, str(error)

    response = {
        "Response-Message": {"Version": version, "Status": status, "Reason": reason},
        "Headers": http.as_json(),
        "Entity-Length": len(payload),
        "Entity-Digest": common_fields["source_payload_digest"],
    }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        response["HTML-Metadata"] = {"Head": head, "Links": page.links}
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": source.as_json(),
        "Payload-Metadata": {
            "Actual-Content-Length": len(source.body),
            "Block-Digest": common_fields["source_block_digest"],
            "HTTP-Response-Metadata": response,
        },
    }
    blocks = {"metadata": ("application/json", json.dumps({"Envelope": envelope}))}
    if page:
        blocks["conversion"] = ("text/plain; charset=utf-8", page.text)
    return [
        common_fields | derived
        for derived in _build_linked_records(warc_headers, blocks)
    ]


def _iter_chunks(records: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        if (size := size + len(record or b"")) >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _provenance_fields(
    headers: Mapping[str, str], block: bytes, body: bytes, payload: bytes
) -> dict:
    """Build the provenance fields and verify the source record's digests.

    Crawlers differ on whether the payload digest covers chunk framing, so both forms are accepted.
    """
    block_digest = headers.get("warc-block-digest")
    payload_digest = headers.get("warc-payload-digest")
    payload_matches = verify_digest(payload_digest, payload) or verify_digest(
        payload_digest, body
    )
    checks = {verify_digest(block_digest, block), payload_matches} - {None}
    return {
        "refers_to": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "source_block_digest": block_digest or digest(block),
        "source_payload_digest": payload_digest or digest(payload),
        "source_intact": all(checks) if checks else None,
    }


def _build_linked_records(
    headers: Mapping[str, str], blocks: Mapping[str, tuple[str, str]]
) -> Iterator[dict]:
    """Yield a record per block, linking each to the response and metadata to its conversion."""
    source_id = headers["warc-record-id"]
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"
        for warc_type in blocks
    }
    for warc_type, (content_type, text) in blocks.items():
        block = text.encode(errors="replace")
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": headers.get("warc-date"),
            "WARC-Target-URI": headers.get("warc-target-uri"),
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        yield {
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "block_digest": fields["WARC-Block-Digest"],
            "record": format_record(fields, block),
        }


def _parse_page(payload: bytes, headers: Mapping[str, str]) -> Page | None:
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    text = _decode(decompress_body(payload, headers), content_type)
    return parse_page(text) if media_type in _HTML_TYPES else Page(None, text, [], [])


def _decode(content: bytes, content_type: str) -> str:
    """Decode using the byte order mark, header charset, in-page charset or UTF-8, in that order."""
    if content.startswith(codecs.BOM_UTF8):
        return content.decode("utf-8-sig", "replace")
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    for declaration in (content_type, content[:_CHARSET_SNIFF_BYTES].decode("latin-1")):
        if charset := _CHARSET_PATTERN.search(declaration):
            try:
                return content.decode(charset[1], "replace")
            except (LookupError, UnicodeError):
                continue
    return content.decode(errors="replace")
