"""Web archives in ZIP packages, read by range without unpacking.

A package is a ZIP file with two members that are stored, not compressed: ``archive/data.warc.gz``, the records,
each a gzip member of its own, and ``indexes/index.cdxj``, a line with place and size of each record. The reader
parses the directories at the end of the ZIP file, with their ZIP64 forms, finds where the members' bytes
begin, and from then on reads single records by range.

Pages with the same payload are written once: the page with the largest id is a response, the others are revisits
that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import open_path, staged

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_URN = "urn:page:"


class ZipMembers:
    """Where the stored members of a ZIP file lie. ``source`` is an open binary file that can seek."""

    def __init__(self, source, size: int):
        self.source = source
        tail_at = max(0, size - 65_557)
        tail = self.range(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file: no end of central directory")
        count, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
        if 0xFFFF == count or 0xFFFFFFFF in (length, at):
            magic, _, wide_at, _ = struct.unpack("<IIQI", self.range(tail_at + end - 20, 20))
            if magic != 0x07064B50:
                raise ValueError("the ZIP64 locator is missing")
            wide = self.range(wide_at, 56)
            if wide[:4] != b"PK\x06\x06":
                raise ValueError("the ZIP64 end of central directory is missing")
            count, length, at = struct.unpack("<QQQ", wide[32:56])
        self.members: dict[str, tuple[int, int]] = {}
        directory, p = self.range(at, length), 0
        for _ in range(count):
            if directory[p : p + 4] != b"PK\x01\x02":
                raise ValueError("the central directory is damaged")
            method, = struct.unpack("<H", directory[p + 10 : p + 12])
            packed, unpacked, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[p + 20 : p + 34])
            header, = struct.unpack("<I", directory[p + 42 : p + 46])
            name = directory[p + 46 : p + 46 + n_name].decode()
            extra = directory[p + 46 + n_name : p + 46 + n_name + n_extra]
            packed, header = self._wide(extra, unpacked, packed, header)
            if method == 0:
                self.members[name] = (header, packed)
            p += 46 + n_name + n_extra + n_comment

    @staticmethod
    def _wide(extra: bytes, unpacked: int, packed: int, header: int) -> tuple[int, int]:
        """Sizes and places of 4 GB and more stand in an extra field, in this order and only if needed."""
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack("<HH", extra[at : at + 4])
            if kind == 1:
                values = iter(struct.unpack(f"<{length // 8}Q", extra[at + 4 : at + 4 + length // 8 * 8]))
                unpacked, packed, header = (next(values) if v == 0xFFFFFFFF else v for v in (unpacked, packed, header))
            at += 4 + length
        return packed, header

    def range(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def place(self, name: str) -> tuple[int, int]:
        """First byte and size of a member's content; its own header says how long that header is."""
        header, size = self.members[name]
        n_name, n_extra = struct.unpack("<HH", self.range(header + 26, 4))
        return header + 30 + n_name + n_extra, size


def _headers(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def warc_record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with the payload, or a revisit that keeps the response's headers only."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_URN}{page}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": "".join((url or f"{_URN}{page}").split()), "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_URN}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) into packages in ``folder``; return the ``path`` of each that counts.

    A null html is an empty payload; rows without a page_id are left out. Tasks name their own files and report them
    when complete, so what a lost task left behind is never read. A payload that very many pages share is one group
    of a partial aggregation, and Spark may split it in the join.
    """
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    shared = rows.groupBy("sha1").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, "sha1", "left").select("page_id", "url", "payload", "sha1", "response")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        files, place = open_path(path)
        out, index, at = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    files.create_dir(place.rpartition("/")[0], recursive=True)
                    out = files.open_output_stream(place, compression=None)
                    package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                    records = package.open(RECORDS, "w", force_zip64=True)
                page, response = row["page_id"], row["response"]
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                record = gzip.compress(warc_record(page, row["url"], row["payload"], digest, None if response == page else response), 5, mtime=0)
                records.write(record)
                index.append(f"{page} {json.dumps({'offset': at, 'length': len(record), 'digest': digest})}\n")
                at += len(record)
        if out is not None:
            records.close()
            package.writestr(INDEX, "".join(index))
            package.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return staged(rows.mapInArrow(write, "path string"), "archives")


def read_archives(files: DataFrame, payload: bool = False) -> DataFrame:
    """One row per record of the packages in ``path``, each read by range through the index.

    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``; with ``payload`` also the
    payload, which revisits don't hold.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                where, place = open_path(path)
                with where.open_input_file(place) as source:
                    package = ZipMembers(source, source.size())
                    begin, _ = package.place(RECORDS)
                    rows, held = [], 0
                    for line in package.range(*package.place(INDEX)).decode().splitlines():
                        entry = json.loads(line.partition(" ")[2])
                        record, http, body = parse_record(gzip.decompress(package.range(begin + entry["offset"], entry["length"])))
                        number = lambda name, fields=record: int(fields[name][1 + len(_URN) : -1]) if name in fields else None
                        rows.append({
                            "page_id": number("WARC-Record-ID"), "payload_bytes": int(http["Content-Length"]), "payload_digest": record["WARC-Payload-Digest"][5:],
                            "record_type": record["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": record["WARC-Target-URI"],
                        } | ({"payload": body if record["WARC-Type"] == "response" else None} if payload else {}))
                        held += len(body) if payload else 100
                        if held > 8 << 20:
                            yield _batch(rows, payload)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows, payload)

    return files.select("path").repartition(F.col("path")).mapInArrow(read, schema + ", payload binary" * payload)


def _batch(rows: list[dict], payload: bool) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string()}
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds | ({"payload": pa.binary()} if payload else {})))


__all__ = ["ZipMembers", "parse_record", "read_archives", "warc_record", "write_archives"]
