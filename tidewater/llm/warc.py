"""Web archives in WARC format, with one gzip member for each record.

Spark writes an archive as one gzip stream over the whole file, which can only
be read from its start. The normaliser inflates each such stream once and
rewrites every record as a gzip member of its own. An index beside the
archives says where each record lies, so that readers fetch single records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import remove_tree

_END = "\r\n\r\n"
_CHUNK = 1 << 20
_INDEX = "archive string, offset bigint, length bigint, record_id string, record_type string"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers give it."""
    sha = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(sha, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
            min_revisit_bytes: int = 0) -> DataFrame:
    """One WARC record for each page, as text without the blank lines that end it.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is a full response, and the others are revisits that
    refer to it. NULL payloads are empty. NULL ids come last. Of rows that share
    id and payload one is the response at most.
    """
    page = pages.select(F.col(page_id).alias("id"), F.coalesce(F.col(url), F.lit("about:blank")).alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("payload"))
    page = page.withColumn("digest", payload_digest(F.col("payload").cast("binary")))
    seen = page.select("digest", "id").distinct()
    first = seen.join(page.groupBy("digest").agg(F.min("id").alias("first")), "digest").select(
        F.col("digest").alias("_digest"), F.struct("id").alias("_key"), "first")
    # Keyed by digest and id together: copies of one payload spread over many tasks. Inside a
    # struct NULL equals NULL, and the numbering below needs no second shuffle.
    page = page.withColumn("key", F.struct("id"))
    page = page.join(first, (F.col("digest") == F.col("_digest")) & (F.col("key") == F.col("_key")))
    nth = F.expr("row_number() over (partition by digest, key order by url)")
    size = F.octet_length("payload")
    page = page.withColumn("nth", nth).withColumn(
        "revisit", (size >= min_revisit_bytes) & ~(F.col("id").eqNullSafe(F.col("first")) & (F.col("nth") == 1)))
    known_id = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    name = lambda id_, n: F.concat(F.lit("<urn:sha1:"), F.sha1(F.concat_ws("|", id_, "digest", n).cast("binary")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(_END))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    body = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    refers = F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                            "WARC-Refers-To: "), name(known_id("first"), F.lit("1")),
                      F.lit("\r\nRefers-To-Page: "), known_id("first"), F.lit("\r\n"))
    return page.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(known_id("id"), F.col("nth").cast("string")),
        F.lit("\r\nWARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        F.lit("\r\nPage-ID: "), known_id("id"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.when(F.col("revisit"), refers).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(body),
        F.lit(_END), body).alias("record"))


def write_monolithic(recs: DataFrame, path: str) -> None:
    """Write records as archives that are each one gzip stream."""
    recs.write.option("compression", "gzip").option("lineSep", _END).text(path)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def _inflated(source) -> Iterator[bytes]:
    """The bytes of a gzip file, piece by piece, over any number of members."""
    member = zlib.decompressobj(31)
    data = source.read(_CHUNK)
    while data:
        yield member.decompress(data, _CHUNK)
        data = member.unconsumed_tail or member.unused_data or source.read(_CHUNK)
        if member.eof:
            member = zlib.decompressobj(31)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def _split(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of every record, with the blank lines that end it."""
    held = bytearray()
    need, headers = None, {}
    for piece in pieces:
        held += piece
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                headers = _headers(bytes(held[:end]))
                need = end + 8 + int(headers["Content-Length"])
            if len(held) < need:
                break
            yield headers, bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends inside a record")


def normalise(spark: SparkSession, source: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite the archives in ``source`` under ``target`` with a gzip member for each record.

    Returns the offset index, which is kept as a table in ``target/index``:
    archive, offset, length, record id and type. A task streams one archive at
    a time and holds one record. It writes under a name of its own and renames the
    file when it is whole, so repeated tasks do no harm.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from uuid import uuid4

        for batch in batches:
            for path in batch["path"].to_pylist():
                name = re.sub(r"\.txt\.gz$", "", path.rsplit("/", 1)[1]) + ".warc.gz"
                here, at = _open(path)
                there, folder = _open(f"{target}/archives")
                there.create_dir(folder, recursive=True)
                part, rows, offset = f"{folder}/.{name}-{uuid4().hex}", [], 0
                with here.open_input_stream(at, compression=None) as stream, \
                        there.open_output_stream(part, compression=None) as out:
                    for headers, record in _split(_inflated(stream)):
                        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        rows.append((f"{target}/archives/{name}", offset, len(member),
                                     headers["WARC-Record-ID"], headers["WARC-Type"]))
                        offset += len(member)
                there.move(part, f"{folder}/{name}")
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["archive", "offset", "length", "record_id", "record_type"])

    archives.mapInArrow(rewrite, _INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(_INDEX).parquet(f"{target}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch every indexed record by its offset: ids, size, digest, type, and what it refers to.

    A response whose payload does not have the digest its header names is an error.
    """
    schema = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
              "url string, archive string, offset bigint")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream = None, None
        number = lambda text: int(text) if text else None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if archive != opened:
                    if stream:
                        stream.close()
                    system, at = _open(archive)
                    opened, stream = archive, system.open_input_file(at)
                stream.seek(offset)
                record = zlib.decompress(stream.read(length), 31)
                warc, http, payload = record[:-4].split(b"\r\n\r\n", 2)
                warc, http = _headers(warc), _headers(http)
                digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                if warc["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{warc['WARC-Record-ID']} in {archive} is damaged")
                rows.append((number(warc["Page-ID"]), int(http["Content-Length"]), digest, warc["WARC-Type"],
                             number(warc.get("Refers-To-Page")), warc["WARC-Target-URI"], archive, offset))
            if rows:
                names = [part.split()[0] for part in schema.split(", ")]
                types = [pa.int64() if "bigint" in part else pa.string() for part in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        if stream:
            stream.close()

    return index.select("archive", "offset", "length").mapInArrow(fetch, schema)


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives under ``folder``, which must be new, and return their offset index."""
    spark = pages.sparkSession
    write_monolithic(records(pages, min_revisit_bytes=min_revisit_bytes), f"{folder}/streams")
    index = normalise(spark, f"{folder}/streams", f"{folder}/records")
    remove_tree(spark, f"{folder}/streams")  # written above; every record is in the new archives
    return index
