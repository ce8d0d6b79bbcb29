"""WARC archives in Zstandard: writing pages as records and reading archives back.

An archive starts with a skippable frame that holds a compression dictionary; then every
record is a frame of its own, so a reader can decode one at a time. Records follow WARC/1.1:
a page whose payload was archived before becomes a ``revisit`` that names the record holding
the payload and carries its HTTP header only.

Archives are written through Spark's text writer with an empty skippable frame as line
separator, which every Zstandard reader passes over. Thus files reach any storage that Spark
reaches, and appear only when their task has succeeded. Reading takes the rows of Spark's
``binaryFile`` source (``path``, ``content``).
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.storage import table
from receiptlens.session import run_dir, stored

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SEPARATOR = "P*M\x18\0\0\0\0"  # a skippable frame of no content
DICTIONARY_BYTES = 16_384
TRAINING_RECORDS = 200  # an archive's dictionary is trained on its first records
MIN_REVISIT_BYTES = 0
DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("path string, offset long, page_id long, record_type string, target_uri string, refers_to long, "
          "payload_bytes long, payload_digest string, problem string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, html: str | None, response_id: int | None, revisit: bool) -> bytes:
    """One WARC record; control characters and spaces of a URL are percent-encoded."""
    payload = (html or "").encode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", url or f"urn:page:{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}", f"WARC-Target-URI: {uri}", "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <urn:page:{response_id}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header, "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for an archive, or None where its records are too few or too alike to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, then one frame per record."""
    first = list(islice(records, TRAINING_RECORDS))
    if not first:
        return
    trained = _dictionary(first)
    if trained:
        content = trained.as_bytes()
        yield DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    for part in (first, records):
        yield from map(packer.compress, part)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    ``page_id`` becomes a response and the others revisit it. A NULL html is an empty payload. Repeated
    rows of the largest id are all responses; a NULL id counts as the smallest.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    largest = stored(keyed.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n"))
                     .filter(F.col("n") > 1).drop("n"), "warc_responses")
    joined = keyed.join(largest, "digest", "left")
    revisit = (F.octet_length(payload) >= min_revisit_bytes) & F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.astype(object).itertuples(index=False))
        known = lambda value: None if pd.isna(value) else value
        number = lambda value: None if pd.isna(value) else int(value)
        records = (record_bytes(number(r.page_id), known(r.url), known(r.html), number(r.response_id), r.revisit) for r in rows)
        part, size = [], 0
        for frame in frames(records):
            part.append(frame)
            size += len(frame)
            if size > 1 << 22:
                yield pd.DataFrame({"frame": part})
                part, size = [], 0
        yield pd.DataFrame({"frame": part})

    packed = joined.select("page_id", "url", "html", "response_id", revisit.alias("revisit")).mapInPandas(archive, "frame binary")
    packed.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def frame_length(data: bytes, at: int) -> int:
    """Length of the Zstandard frame that starts at ``at``, from its header and block sizes alone."""
    flags = data[at + 4]
    single = flags >> 5 & 1
    sizes = (0, 1, 2, 4)[flags & 3] + ((1 if single else 0), 2, 4, 8)[flags >> 6]
    end = at + 5 + (not single) + sizes
    last = False
    while not last:
        block = int.from_bytes(data[end:end + 3], "little")
        if end + 3 > len(data):
            raise ValueError("frame cut off")
        last = bool(block & 1)
        end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    end += 4 * (flags >> 2 & 1)
    if end > len(data):
        raise ValueError("frame cut off")
    return end - at


def archive_records(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and decoded bytes of each record of an archive, one at a time."""
    at, plain = 0, zstandard.ZstdDecompressor()
    reader = plain
    while at < len(data):
        magic = data[at:at + 4]
        if magic == FRAME_MAGIC:
            length = frame_length(data, at)
            yield at, reader.decompressobj().decompress(data[at:at + length])
        elif 0x50 <= magic[0] <= 0x5F and magic[1:] == DICTIONARY_MAGIC[1:]:
            length = 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if at == 0 and magic == DICTIONARY_MAGIC:
                content = data[8:length]
                if content[:4] == FRAME_MAGIC:
                    content = plain.decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        else:
            raise ValueError(f"no frame at byte {at}")
        at += length


def parsed_record(record: bytes) -> dict:
    """Fields of a record after checking its version, headers, lengths and payload digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    out = {"page_id": number("warc-record-id"), "record_type": fields.get("warc-type"), "refers_to": number("warc-refers-to"),
           "target_uri": fields.get("warc-target-uri"), "payload_bytes": None, "payload_digest": None}
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if n not in fields]
    if not found or not version.startswith("WARC/1.") or missing or len(fields) != len(lines):
        return out | {"problem": f"bad header {', '.join(missing)}".strip()}
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "content length differs"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    revisit = out["record_type"] == "revisit"
    out["payload_bytes"] = int(length[1]) if revisit and length else len(payload)
    named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    out["payload_digest"] = named if revisit else payload_digest(payload)
    if not revisit and (out["payload_digest"] != named or length and int(length[1]) != len(payload)):
        return out | {"problem": "payload differs from its digest or length"}
    return out | {"problem": None}


def read_archives(files: DataFrame) -> DataFrame:
    """Records of archives given as ``path`` and ``content``; ``problem`` tells what is wrong with one, else NULL.

    An archive that breaks off or holds something else than frames gives its records up to there, then
    one row that has only ``path``, ``offset`` and ``problem``.
    """
    columns = [field.split()[0] for field in RECORD.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, at = [], -1
                try:
                    for at, record in archive_records(content):
                        rows.append({"path": path, "offset": at} | parsed_record(record))
                except (ValueError, IndexError, zstandard.ZstdError) as error:
                    rows.append({"path": path, "offset": at + 1, "problem": f"unreadable after this: {error}"})
                table = pd.DataFrame(rows, columns=columns, dtype=object)
                yield table.astype({c: "Int64" for c in ("page_id", "refers_to", "payload_bytes")})

    return files.select("path", "content").mapInPandas(records, RECORD)


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` in the folder ``path`` and read the archives back: a row per page.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``problem``.
    """
    write_archives(pages, path)
    files = pages.sparkSession.read.format("binaryFile").load(path)
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def archived_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All web pages, written to WARC archives and read from them."""
    return archived_pages(table(spark, base_dir, "pages", "page_id", "url", "html"), run_dir(spark, "warc_archives"))
