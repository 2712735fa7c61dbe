"""WARC archives of separately compressed records that share one Zstandard dictionary.

A file begins with a skippable frame that holds the dictionary, followed by one
frame per record, as readers of ``.warc.zst`` files expect. Spark writes and
reads the files, so they can lie on any storage it knows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
PADDING_FRAME = 0x184D2A50
#: Spark ends each written line with a newline. This frame header makes it the
#: one byte of a frame that decompressors skip.
LINE_END = struct.pack("<II", PADDING_FRAME, 1)
READ_BYTES = 1 << 16
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, which is 32 digits of 5 bits."""
    digest = F.sha1(payload)
    groups = []
    for part in range(4):  # 10 hexadecimal digits are 8 of base 32
        bits = F.conv(F.substring(digest, part * 10 + 1, 10), 16, 10).cast("long")
        groups += [F.substring(F.lit(BASE32), F.shiftright(bits, 35 - 5 * k).bitwiseAND(F.lit(31)).cast("int") + 1, F.lit(1)) for k in range(8)]
    return F.concat(*groups)


def train_dictionary(payloads: DataFrame, size: int = 64 * 1024, sample_rows: int = 2000, max_bytes: int = 32 * 1024) -> bytes:
    """A dictionary from about ``sample_rows`` random payloads of up to ``max_bytes`` each.

    Too few or too uniform ones cannot be trained on; then they are the dictionary as they
    stand, up to ``size``. Without any there is none.
    """
    fitting = payloads.select(F.col("payload")).where(F.length("payload").between(1, max_bytes))
    share = min(1.0, sample_rows / max(1, fitting.count()))
    samples = [bytes(r[0]) for r in fitting.sample(share, 5).limit(2 * sample_rows).collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


def with_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` (page_id, url, payload) with digest, size, and for repeated payloads ``refers_to``.

    Of equal payloads of at least ``least_bytes``, the greatest page_id keeps the payload.
    Rows that share that id as well all keep it.
    """
    known = records.select("page_id", "url", "payload").withColumns({"payload_digest": payload_digest(F.col("payload")), "payload_bytes": F.length("payload").cast("long")})
    kept = (known.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("kept") != F.coalesce("page_id", F.col("kept") - 1)), F.col("kept"))
    return known.join(kept, "payload_digest", "left").withColumn("refers_to", refers).drop("kept")


def warc_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record, whose block ends with the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page_id or ''}>", "WARC-Date": date,
              "WARC-Target-URI": "".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, dictionary: bytes, date: str = "2024-01-01T00:00:00Z",
                   archive_bytes: int = 16 << 20, level: int = 3) -> None:
    """Write ``records`` (as from ``with_revisits``) as archives of about ``archive_bytes`` under ``path``."""
    shared = records.sparkSession.sparkContext.broadcast(dictionary)

    def compress(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=words, write_checksum=True)
        head = struct.pack("<II", DICTIONARY_FRAME, len(shared.value)) + shared.value
        archive, place, held = 0, 0, 0
        for rows in parts:
            out = []
            for r in rows.itertuples(index=False):
                if held > archive_bytes:
                    archive, place, held = archive + 1, 0, 0
                if not place:
                    out.append((archive, 0, head + LINE_END))
                frame = packer.compress(warc_record(r.page_id, r.url, r.payload, r.payload_digest, r.refers_to, date)) + LINE_END
                place, held = place + 1, held + len(frame)
                out.append((archive, place, frame))
            yield pd.DataFrame(out, columns=["archive", "place", "frame"])

    frames = (records.select(F.col("page_id").cast("string"), "url", "payload", "payload_digest", F.col("refers_to").cast("string"))
              .mapInPandas(compress, "archive int, place long, frame binary"))
    (frames.sortWithinPartitions("archive", "place").select("archive", F.col("frame").cast("string").alias("value"))
     .write.partitionBy("archive").option("compression", "none").text(path))


def _frames(data: bytes) -> Iterator[bytes]:
    """The records of one archive, decompressed one at a time."""
    view, at, unpacker = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == PADDING_FRAME:
            if magic == DICTIONARY_FRAME and size:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            piece = view[at:at + READ_BYTES]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Header fields, HTTP content length and payload of one record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields | {"length": int(http.rpartition(b"Content-Length: ")[2]), "payload": payload}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    A revisit's payload is null. Responses are checked against their digest's length.
    """
    def records(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn and len(urn) > len("<urn:page:>") else None
        columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

        for files in parts:
            for data in files["content"]:
                rows, held = [], 0
                for r in map(parse_record, _frames(data)):
                    revisit = r["WARC-Type"] == "revisit"
                    if not revisit and len(r["payload"]) != r["length"]:
                        raise ValueError(f"record {r['WARC-Record-ID']} is incomplete")
                    rows.append((number(r["WARC-Record-ID"]), r["WARC-Target-URI"], r["length"], r["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 r["WARC-Type"], number(r.get("WARC-Refers-To")), r["payload"] if with_payload and not revisit else None))
                    held += len(r["payload"]) if with_payload else 100
                    if held > 16 << 20:
                        yield table(rows)
                        rows, held = [], 0
                yield table(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInPandas(records, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
