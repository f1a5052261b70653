"""Web archives packaged as ZIP files, read by range without unpacking.

A package holds two members, both stored without compression: ``archive/data.warc.gz``,
where each WARC record is a gzip member of its own, and ``indexes/index.cdxj``, one line
for each record with its place in the archive. So a reader needs the package's
directory, its index, and then only the bytes of the records it wants.

Null payloads are empty. Payloads shorter than ``least_bytes`` are always stored. Among
rows with one payload, all with the smallest id are responses (repeated rows included)
and the others revisit it; a null id never comes first unless all are null. An empty
table writes no package.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.files import create, open_random
from spendlens.session import checkpointed

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of records after which a task closes its package and starts the next.
PACKAGE_BYTES = 32_000_000
RECORD_ID = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "record_id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def mark_revisits(pages: DataFrame, id_col: str, uri_col: str, payload_col: str, least_bytes: int = 100) -> DataFrame:
    """Pages as records to write, those that repeat an earlier payload pointing to its first page."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(id_col).cast("long").alias("record_id"), F.col(uri_col).alias("uri"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"), (F.octet_length(payload) >= least_bytes).alias("long_enough"),
    )
    repeated = records.where("long_enough").groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    records = records.join(repeated.where("n > 1").select("digest", "first"), "digest", "left")
    revisits = F.col("long_enough") & F.col("first").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("first"))
    return records.select("record_id", "uri", "payload", "digest", F.when(revisits, F.col("first")).alias("refers_to"))


def warc_record(record_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header, which tells its payload's length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if record_id is None else record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub("[\\x00-\\x20\\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": SAME_PAYLOAD if refers_to is not None else None,
        "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORD`` and the payload (null for a revisit); a payload that its digest belies is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(found) if (found := fields.get(name, "")[1 + len(RECORD_ID) : -1]) else None
    return {
        "record_id": number("WARC-Record-ID"), "uri": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest, "payload": None if revisit else payload,
    }


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`mark_revisits` into packages in ``folder``; one row (path, records) for each.

    Only packages listed there count: a task that was lost and run again leaves one that no row names.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def package(members: list[bytes], index: list[str]) -> pd.DataFrame:
        with zipfile.ZipFile(whole := io.BytesIO(), "w", zipfile.ZIP_STORED) as z:
            z.writestr(RECORDS, b"".join(members))
            z.writestr(INDEX, "".join(index))
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        with create(path) as out:
            out.write(whole.getbuffer())
        return pd.DataFrame({"path": [path], "records": [len(members)]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, index, at = [], [], 0
        for batch in batches:
            rows = batch.astype({"record_id": "object", "refers_to": "object"})
            for row in rows.where(rows.notna(), None).itertuples(index=False):
                ids = [None if x is None else int(x) for x in (row.record_id, row.refers_to)]
                record = warc_record(ids[0], row.uri, row.payload, row.digest, ids[1], date)
                members.append(gzip.compress(record, 1, mtime=0))
                place = {"url": row.uri, "digest": row.digest, "offset": at, "length": len(members[-1])}
                index.append(f"{row.digest} {date} {json.dumps(place)}\n")
                at += len(members[-1])
                if at > PACKAGE_BYTES:
                    yield package(members, index)
                    members, index, at = [], [], 0
        if members:
            yield package(members, index)

    exact = records.withColumns({c: F.col(c).cast("string") for c in ("record_id", "refers_to")})
    return checkpointed(exact.mapInPandas(write, "path string, records long"))


def zip_members(f: NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member of a ZIP file lies: name to (offset, length), from its (ZIP64) directory."""
    size = f.size()
    tail = f.read_at(min(size, 65_557), max(0, size - 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == entries or 0xFFFFFFFF in (length, start):
        locator = f.read_at(20, size - len(tail) + end - 20)
        (wide,) = struct.unpack_from("<Q", locator, 8)
        entries, length, start = struct.unpack_from("<QQQ", f.read_at(56, wide), 32)
    directory, at, members = f.read_at(length, start), 0, {}
    for _ in range(entries):
        method, stored, full, name_len, extra_len, note_len, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        full, stored, offset = _widened(extra, full, stored, offset)
        at += 46 + name_len + extra_len + note_len
        if method == 0:
            own_name, own_extra = struct.unpack_from("<HH", f.read_at(30, offset), 26)
            members[name] = offset + 30 + own_name + own_extra, stored
    return members


def _widened(extra: bytes, *numbers: int) -> list[int]:
    """Numbers that do not fit 32 bits, taken from a directory entry's ZIP64 field in their order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if n == 0xFFFFFFFF else n for n in numbers]
        at += 4 + length
    return list(numbers)


def read_package(path: str) -> Iterator[dict]:
    """Every record that a package's index lists, each fetched by its own range."""
    with open_random(path) as f:
        members = zip_members(f)
        start, _ = members[RECORDS]
        at, length = members[INDEX]
        for line in f.read_at(length, at).decode().splitlines():
            place = json.loads(line.split(" ", 2)[2])
            yield parse_record(gzip.decompress(f.read_at(place["length"], start + place["offset"])))


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the packages in column ``path``, with its payload if asked for."""
    schema = RECORD + ", payload binary" * payloads
    columns = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                out = pd.DataFrame([[r[c] for c in columns] for r in read_package(path)], columns=columns)
                yield out.astype({"record_id": "Int64", "refers_to": "Int64"})

    # A count keeps Spark from merging these few rows, each of which is a package to read, into one task.
    return packages.repartition(max(1, packages.count())).mapInPandas(read, schema)
