"""Read and write web archives (WARC, ISO 28500) as DataFrames with one binary `record` per row.

I/O uses Spark's text data source, so files can be on any Hadoop file system, are streamed rather than loaded
into memory, and use the standard commit protocol. Each row holds a record without its trailing blank lines.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.tables import flat_map_rows, map_partitions
from auditlens.sources import files

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_GZIP_MEMBER_LAST_BYTE = b"\0"
_FILE_EXTENSIONS = {"gzip": ".warc.gz", "none": ".warc"}
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")


class Message:
    """A parsed WARC record or HTTP message: a start line, header fields and a body."""

    def __init__(self, raw: bytes) -> None:
        header, self.body = (*_HEADER_END_PATTERN.split(raw, maxsplit=1), b"")[:2]
        first_line, *lines = _FOLDED_LINE_PATTERN.sub(
            " ", header.decode(errors="surrogateescape")
        ).split("\n")
        self.first_line = first_line.strip()
        self.fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        self._first_values = {
            name.lower(): value for name, value in reversed(self.fields)
        }

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header field. The lookup is case-insensitive."""
        return self._first_values.get(name.lower(), default)

    @property
    def declared_length(self) -> int | None:
        length = self.get("Content-Length", "")
        return int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting fields whose value is None and adding Content-Length."""
    lines = [
        f"{name}: {value}"
        for name, value in (*fields, ("Content-Length", len(block)))
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode(errors="surrogateescape")
        + _BLANK_LINE
        + block
    )


def compute_digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest such as `sha256:...`. Returns None if it is missing or the algorithm is unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a DataFrame with `file` and `record` columns.

    Blocks containing nested WARC records are reassembled using Content-Length. If an input split of a large
    uncompressed file ends inside such a block, it is returned as a truncated record followed by the remainder.
    """
    fragments_df = spark.read.text(
        path, lineSep=(_BLANK_LINE + _VERSION_PREFIX).decode()
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("piece"),
    )
    return map_partitions(fragments_df, _assemble_records, "file string, record binary")


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write non-null records to a new directory, one `.warc.gz` file per partition (`.warc` for "none").

    Each record is a separate gzip member, as the standard recommends, so readers can seek to any record's offset.
    """
    if compression not in _FILE_EXTENSIONS:
        raise ValueError(f"The compression must be one of {sorted(_FILE_EXTENSIONS)}.")
    records = records.select(F.col("record").cast("binary")).dropna()
    line_sep = _BLANK_LINE
    if compression == "gzip":
        records = flat_map_rows(records, _compress_record, "record binary")
        line_sep = _GZIP_MEMBER_LAST_BYTE
    records.select(F.col("record").cast("string")).write.text(
        output_dir, compression="none", lineSep=line_sep.decode()
    )

    spark = records.sparkSession
    for name in files.list_dir(spark, output_dir):
        if name.endswith(".txt"):
            files.rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{_FILE_EXTENSIONS[compression]}",
            )


def _compress_record(row: dict) -> Iterator[dict]:
    """Gzip a record and strip the last byte, which the text writer adds back as its mandatory line separator.

    A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB. If that byte
    is nonzero, an empty member is appended.
    """
    member = gzip.compress(row["record"] + _BLANK_LINE, compresslevel=6, mtime=0)
    if not member.endswith(_GZIP_MEMBER_LAST_BYTE):
        member += gzip.compress(b"", mtime=0)
    yield {"record": member.removesuffix(_GZIP_MEMBER_LAST_BYTE)}


def _assemble_records(rows: Iterator[dict]) -> Iterator[dict]:
    for (file, split_offset), split_rows in groupby(rows, itemgetter("file", "split")):
        fragments = (
            _VERSION_PREFIX * bool(split_offset or index) + row["piece"]
            for index, row in enumerate(split_rows)
        )
        for fragment in fragments:
            record, parts = Message(fragment), [fragment]
            missing_bytes = (record.declared_length or 0) - len(record.body)
            while (
                missing_bytes > 0
                and (next_fragment := next(fragments, None)) is not None
            ):
                parts.append(next_fragment)
                missing_bytes -= len(_BLANK_LINE) * (
                    len(parts) > 2 or _BLANK_LINE in fragment
                ) + len(next_fragment)
            record_bytes = _BLANK_LINE.join(parts)
            yield {
                "file": file,
                "record": (
                    record_bytes.removesuffix(_BLANK_LINE)
                    if missing_bytes < 0
                    else record_bytes
                ),
            }
