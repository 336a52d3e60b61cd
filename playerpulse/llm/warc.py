"""WARC archives in Zstandard frames with a shared dictionary.

An archive (``*.warc.zst``) starts with a skippable frame that holds the
dictionary, followed by one frame per record. Repeated payloads are stored once:
the others become revisit records that name the response holding the bytes.
Archives of other crawlers, with any record types, ids and digests, are read too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.files import open_folder, publish
from playerpulse.llm.tables import stored

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_TYPE = "application/http; msgtype=response"
#: Payloads shorter than this are stored again each time.
MIN_SHARED_BYTES = 100
#: Uncompressed payload bytes after which a new archive begins.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 32 << 10
#: Records of an archive, evenly spread, from which its dictionary is trained.
DICTIONARY_SAMPLES = 400

#: A payload held by more than one in so many pages is frequent; there are fewer such payloads than this.
FREQUENT_SHARE = 10_000

RECORD_SCHEMA = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
                 "refers_to bigint, target_uri string, record_id string, refers_to_record string, payload binary")
PAGE_ID = re.compile(r"<urn:page:(-?\d{1,19})>")


class WarcError(ValueError):
    """An archive breaks the format; the message says where."""


# ---------------------------------------------------------------- one record


def _header_text(value: str) -> str:
    return "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in value)


def encode_record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, refers_to: int | None,
                  date: str, size: int | None = None) -> bytes:
    """The bytes of a response record, or of a revisit record if ``refers_to`` is given.

    A revisit needs no payload, only its ``size``. Without a page_id the record is named by its digest.
    """
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:sha256:{digest}"
    size = len(payload) if size is None else size
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header_text(url or name)}",
        f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"Content-Type: {HTTP_TYPE}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _fields(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with a blank continues the one before."""
    fields, name = {}, None
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise WarcError(f"header line without a colon: {line[:80]!r}")
        name = name.strip().lower()
        fields[name] = value.strip()
    return fields


def _page(record_id: str | None) -> int | None:
    """The page that a record id of :func:`encode_record` names; other ids name none."""
    match = PAGE_ID.fullmatch(record_id or "")
    page = int(match[1]) if match else None
    return page if page is not None and -(1 << 63) <= page < 1 << 63 else None


def _matches(stated: str, data: bytes) -> bool:
    """Whether ``data`` has the digest ``stated`` as ``algorithm:value``, in hex or base32; unknown algorithms pass."""
    algorithm, _, value = stated.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    found = hashlib.new(algorithm, data, usedforsecurity=False)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def _http_parts(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of an HTTP message; servers send all kinds of lines, so odd ones are passed over."""
    head, _, body = block.partition(b"\r\n\r\n")
    return _fields([line for line in head.decode("latin-1").split("\r\n")[1:] if ":" in line]), body


def decode_record(record: bytes, where: str = "record") -> dict:
    """The parts of one record (see ``RECORD_SCHEMA``), after checking its version, fields, length and digests.

    The payload is the body of an HTTP message, else the whole block. A revisit
    has none; its size and digest are those it states, and null if it states no
    size or no SHA-256. page_id and refers_to are null unless the ids name pages.
    A body in transfer coding is not held against the payload digest, which some
    crawlers take before and some after decoding.
    """
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError(f"{where}: no WARC header")
    try:
        fields = _fields(lines)
    except WarcError as err:
        raise WarcError(f"{where}: {err}") from None
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if missing:
        raise WarcError(f"{where}: missing {sorted(missing)}")
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise WarcError(f"{where}: Content-Length is {length[:40]!r}, the block has {len(rest) - 4} bytes")
    block = rest[:-4]
    if not _matches(fields.get("warc-block-digest", ""), block):
        raise WarcError(f"{where}: block differs from its digest")
    http, payload = {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, payload = _http_parts(block)
    kind, stated = fields["warc-type"].lower(), fields.get("warc-payload-digest", "")
    if kind == "revisit":
        size = http.get("content-length", "")
        size, payload = int(size) if size.isdecimal() and len(size) < 19 else None, None
        digest = _hex_sha256(stated)
    else:
        whole = "warc-truncated" not in fields and "transfer-encoding" not in http and "warc-segment-number" not in fields
        if whole and not _matches(stated, payload):
            raise WarcError(f"{where}: payload differs from its digest")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return {
        "page_id": _page(fields["warc-record-id"]), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
        "refers_to": _page(fields.get("warc-refers-to")), "target_uri": fields.get("warc-target-uri"),
        "record_id": fields["warc-record-id"], "refers_to_record": fields.get("warc-refers-to"), "payload": payload,
    }


def _hex_sha256(stated: str) -> str | None:
    """The SHA-256 that a header states in hex or base32, as lower-case hex."""
    algorithm, _, value = stated.partition(":")
    if algorithm.lower().replace("-", "") != "sha256":
        return None
    if len(value) == 64:
        return value.lower()
    try:
        return base64.b32decode(value.upper().rstrip("=") + "====").hex()
    except ValueError:
        return None


# --------------------------------------------------------------- one archive


def write_archive(records: list[bytes]) -> bytes:
    """One archive: dictionary frame, then a frame per record.

    Too few or too small records train no dictionary; the archive then starts
    with its first record.
    """
    try:
        samples = [r[:16384] for r in records[:: max(1, len(records) // DICTIONARY_SAMPLES)]]
        shared = zstd.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstd.ZstdError:
        shared = None
    packer = zstd.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
    frames = [packer.compress(r) for r in records]
    if shared:
        stored = zstd.ZstdCompressor(level=9).compress(shared.as_bytes())
        frames.insert(0, struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored)
    return b"".join(frames)


def read_archive(data: bytes, name: str = "archive") -> Iterator[dict]:
    """The records of an archive, one frame at a time.

    The dictionary may be stored plain or compressed. Truncated frames, other
    bytes between frames and invalid records raise :class:`WarcError`.
    """
    view, at, shared = memoryview(data), 0, None
    while at + 8 <= len(view) and (head := struct.unpack_from("<II", view, at))[0] in SKIPPABLE:
        content = bytes(view[at + 8: at + 8 + head[1]])
        if len(content) != head[1]:
            raise WarcError(f"{name}: skippable frame at byte {at} is cut short")
        if head[0] == DICTIONARY_FRAME and at == 0:
            try:
                plain = zstd.ZstdDecompressor().decompress(content) if content[:4] == ZSTD_MAGIC else content
            except zstd.ZstdError as err:
                raise WarcError(f"{name}: damaged dictionary: {err}") from err
            shared = zstd.ZstdCompressionDict(plain)
        at += 8 + head[1]
    unpacker = zstd.ZstdDecompressor(dict_data=shared)
    while at < len(view):
        frame, parts, end = unpacker.decompressobj(), [], at
        try:
            while not frame.eof and end < len(view):
                parts.append(frame.decompress(view[end: end + 65536]))
                end = min(end + 65536, len(view))
        except zstd.ZstdError as err:
            raise WarcError(f"{name}: bad frame at byte {at}: {err}") from err
        if not frame.eof:
            raise WarcError(f"{name}: frame at byte {at} is cut short")
        yield decode_record(b"".join(parts), f"{name}, byte {at}")
        at = end - len(frame.unused_data)


# --------------------------------------------------------------- whole tables


def with_references(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES, share: int = FREQUENT_SHARE) -> DataFrame:
    """Columns page_id, url, payload, size, digest and refers_to of every page.

    Of equal payloads of at least ``min_shared_bytes``, the smallest page_id
    keeps the bytes; the others refer to it and have no payload. References are
    found from ids, digests and sizes alone. Payloads that more than one in
    ``share`` pages hold are looked up in a broadcast table of fewer than
    ``share`` rows, so that copies of a frequent page never meet in one task.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows = rows.withColumn("size", F.octet_length("payload"))
    large = F.col("size") >= min_shared_bytes
    first = stored(rows.where(large).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "shared-payloads")
    often = F.col("copies") * share > pages.count()
    frequent = F.broadcast(first.where(often).select(F.col("digest").alias("often"), F.col("first_id").alias("often_id")))
    rare = first.where(~often).select(F.col("digest").alias("shared"), "first_id")
    found = rows.join(frequent, large & (F.col("digest") == F.col("often")), "left")
    # What needs no look-up gets a key of its own, which spreads it over the tasks.
    alone = F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.col("url"), F.lit("")))
    found = found.withColumn("key", F.when(large & F.col("often").isNull(), F.col("digest")).otherwise(alone))
    # Copies of frequent pages leave their bytes behind before the shuffle.
    own = F.col("often_id").isNull() | F.col("often_id").eqNullSafe(F.col("page_id"))
    found = found.withColumn("payload", F.when(own, F.col("payload")))
    origin = F.coalesce("often_id", "first_id")
    refers_to = F.when(~origin.eqNullSafe(F.col("page_id")), origin)
    return found.join(rare, F.col("key") == F.col("shared"), "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "size", "digest", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write every row of ``pages`` (page_id, url, html) as a record under ``folder``.

    ``folder`` must be new and seen by all executors. Each task sorts its rows
    and numbers its archives, so a task that runs again writes the same files
    over its first attempt. A null html is an empty payload, a null url is
    replaced by the record's id, a record without page_id is named by its digest,
    and a repeated row gives a record each time.
    Returns the number of records.
    """
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, written = TaskContext.get().partitionId(), 0, 0
        records, held = [], 0

        def flush():
            nonlocal records, held, number, written
            publish(folder, f"part-{part:06d}-{number:05d}.warc.zst", write_archive(records))
            number, written, records, held = number + 1, written + len(records), [], 0

        for batch in batches:
            for page_id, url, payload, size, digest, refers_to in batch.itertuples(index=False):
                page, origin = (None if pd.isna(i) else int(i) for i in (page_id, refers_to))
                records.append(encode_record(page, url, payload, digest, origin, date, size))
                held += len(records[-1])
                if held >= archive_bytes:
                    flush()
        if records:
            flush()
        yield pd.DataFrame({"records": [written]})

    # As text, ids of over 53 bits survive a column with nulls.
    rows = with_references(pages).sortWithinPartitions("page_id").withColumns(
        {c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    counts = rows.mapInPandas(write, "records bigint")
    return counts.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row per record of the archives in ``folder`` (see ``RECORD_SCHEMA``).

    Every record is decoded and checked; ``payloads=False`` leaves the payload
    column out of the result. A revisit has no payload but states its length.
    """
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.removesuffix(", payload binary")
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in batch.itertuples(index=False):
                rows, held = [], 0
                for record in read_archive(data, name):
                    held += len(record["payload"] or b"") if payloads else 0
                    rows.append([record[c] for c in names])
                    if len(rows) == 5000 or held > 16 << 20:
                        yield _frame(rows, names)
                        rows, held = [], 0
                yield _frame(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("path", "content").mapInPandas(read, schema)


def _frame(rows: list[list], names: list[str]) -> pd.DataFrame:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    whole = ("page_id", "payload_bytes", "refers_to")
    return pd.DataFrame({name: pd.array(list(values), dtype="Int64" if name in whole else object)
                         for name, values in zip(names, columns, strict=True)})
