"""Derive metadata (WAT) and plain-text conversion (WET) records from archived HTTP responses.

Responses are converted independently, so no shuffle is needed. Derived records reuse the response's date
and get an ID hashed from the response, so task retries produce identical output.
"""

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.html_text import Page, parse_html
from auditlens.llm.tables import flat_map_rows
from auditlens.llm.warc import Message, build_record, digest_matches, compute_digest

_DERIVATIVE_SCHEMA = (
    "warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string, "
    "source_block_digest string, source_payload_digest string, block_digest string, problem string, record binary"
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_SNIFFED_BYTES = 1024


def build_derivatives(
    records: DataFrame, max_inflated_bytes: int = 1 << 26
) -> DataFrame:
    """Build a `metadata` row for each response `record`, plus a `conversion` row if it contains text.

    Both records reference the response in WARC-Refers-To and each other in WARC-Concurrent-To, and copy its
    target URI, date and digests. The metadata block is JSON containing all WARC and HTTP headers (in order,
    including duplicates), the declared and computed digests, and an HTML page's title, meta tags and links.

    `problem` is set if a response is truncated, fails digest validation, cannot be decoded or decompresses to
    more than `max_inflated_bytes`; the last two produce no conversion record. Other record types are skipped.
    A null or malformed record produces one row with only `problem` set. An empty page produces an empty
    conversion record. Input rows are not deduplicated, and other columns are ignored.
    """
    return flat_map_rows(
        records.select(F.col("record").cast("binary")),
        partial(_derive_records, max_inflated_bytes),
        _DERIVATIVE_SCHEMA,
    )


def _derive_records(max_inflated_bytes: int, row: dict) -> Iterator[dict]:
    source = Message(row["record"] or b"")
    if not source.first_line.startswith("WARC/") or source.declared_length is None:
        yield {"problem": "not a WARC record"}
        return
    if source.get("WARC-Type", "").lower() != "response":
        return

    block = source.body[: source.declared_length]
    is_http = block.startswith(b"HTTP/")
    response = Message(block) if is_http else Message(b"\r\n\r\n" + block)
    declared = {
        "Block": source.get("WARC-Block-Digest"),
        "Payload": source.get("WARC-Payload-Digest"),
    }
    computed = {
        "Block": compute_digest(block),
        "Payload": compute_digest(response.body),
    }
    problem = (
        "cut off"
        if len(block) < source.declared_length
        else _check_digests(declared, computed, block, response)
    )
    try:
        page = _extract_page(
            (response if is_http else source).get("Content-Type", ""),
            response,
            max_inflated_bytes,
        )
    except ValueError as error:
        page, problem = None, problem or str(error)

    envelope = {
        "WARC-Header-Metadata": source.fields,
        "HTTP-Response-Metadata": {
            "Status-Line": response.first_line,
            "Headers": response.fields,
        },
        "Digests": {"Declared": declared, "Computed": computed},
        "HTML-Metadata": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
        "Problem": problem,
    }
    blocks = {
        "metadata": (
            "application/json",
            json.dumps({"Envelope": envelope}, separators=(",", ":")).encode(),
        )
    }
    if page:
        blocks["conversion"] = "text/plain; charset=utf-8", page.text.encode(
            errors="replace"
        )
    digests = {
        digest_type: declared[digest_type] or computed[digest_type]
        for digest_type in declared
    }
    yield from (
        derived | {"problem": problem}
        for derived in _build_linked_records(source, digests, blocks)
    )


def _build_linked_records(
    source: Message, digests: dict[str, str], blocks: dict[str, tuple[str, bytes]]
) -> Iterator[dict]:
    source_id, target_uri, date = (
        source.get(f"WARC-{name}") for name in ("Record-ID", "Target-URI", "Date")
    )
    source_key = ascii((source_id, target_uri, date, digests["Block"]))
    record_ids = {
        warc_type: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, warc_type + source_key)}>"
        for warc_type in blocks
    }
    for warc_type, (content_type, block) in blocks.items():
        fields = {
            "warc_type": ("WARC-Type", warc_type),
            "record_id": ("WARC-Record-ID", record_ids[warc_type]),
            "date": ("WARC-Date", date),
            "target_uri": ("WARC-Target-URI", target_uri),
            "refers_to": ("WARC-Refers-To", source_id),
            "concurrent_to": (
                "WARC-Concurrent-To",
                record_ids.get("conversion" if warc_type == "metadata" else "metadata"),
            ),
            "source_block_digest": ("WARC-Source-Block-Digest", digests["Block"]),
            "source_payload_digest": ("WARC-Source-Payload-Digest", digests["Payload"]),
            "block_digest": ("WARC-Block-Digest", compute_digest(block)),
            "content_type": ("Content-Type", content_type),
        }
        columns = {
            column: value and value.encode(errors="replace")
            for column, (_, value) in fields.items()
        }
        yield columns | {"record": build_record(fields.values(), block)}


def _check_digests(
    declared: dict, computed: dict, block: bytes, response: Message
) -> str | None:
    if (
        declared["Block"] != computed["Block"]
        and digest_matches(declared["Block"], block) is False
    ):
        return "wrong block digest"
    if (
        declared["Payload"] != computed["Payload"]
        and digest_matches(declared["Payload"], response.body) is False
    ):
        # Crawlers differ on whether they compute the payload digest before or after chunked transfer decoding.
        return (
            None
            if digest_matches(declared["Payload"], _decode_chunked_body(response))
            else "wrong payload digest"
        )
    return None


def _extract_page(
    content_type: str, response: Message, max_inflated_bytes: int
) -> Page | None:
    """Decode and parse the response body, or return None for non-text content types."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        return None
    body = _decompress_body(
        _decode_chunked_body(response),
        response.get("Content-Encoding", "").lower(),
        max_inflated_bytes,
    )
    charset = _CHARSET_PATTERN.search(
        content_type.encode(errors="replace")
    ) or _CHARSET_PATTERN.search(body, 0, _SNIFFED_BYTES)
    try:
        text = body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    text = text.removeprefix("\ufeff")
    return parse_html(text) if media_type in _HTML_TYPES else Page(text=text)


def _decode_chunked_body(response: Message) -> bytes:
    if "chunked" not in response.get("Transfer-Encoding", "").lower():
        return response.body
    chunks, offset = [], 0
    while (chunk_header := _CHUNK_SIZE_PATTERN.match(response.body, offset)) and (
        chunk_size := int(chunk_header[1], 16)
    ):
        offset = min(chunk_header.end() + chunk_size, len(response.body))
        chunks.append(response.body[chunk_header.end() : offset])
    # Some crawlers store the decoded body but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks or chunk_header else response.body


def _decompress_body(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                decompressed = zlib.decompressobj(wbits).decompress(body, max_bytes + 1)
            except zlib.error:
                continue
            if len(decompressed) > max_bytes:
                raise ValueError("inflates beyond the limit")
            return decompressed
    raise ValueError("cannot be decoded")
