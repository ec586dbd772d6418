"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so a record can be read by its range
alone. Captures are indexed by URL with the host reversed, which puts pages of one site side by
side. The sorted index lies in compressed blocks; a sparse directory holds the first key of each block.
A look-up searches the directory, reads one block, searches it, and reads the record's range.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.session import materialized, run_dir
from tunelake.sources.tables import read_table

#: Payloads from this size on are stored once; equal ones refer to the stored record.
REVISIT_BYTES = 1000

#: Captures of an index block, at least. Blocks grow with the index, so that the directory never has
#: more than about ``DIRECTORY_ROWS`` rows.
BLOCK_LINES = 3000
DIRECTORY_ROWS = 1 << 16

#: An archive file is closed once it is larger.
FILE_BYTES = 1 << 30

_HEADER = re.compile(rb"^([^:\r\n]+): ?(.*?)\r$", re.M)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host reversed by its labels, then path and query, in lower case.

    Scheme, ``www.``, user, port and fragment do not count. Null and empty URLs have the key ``)/``.
    """
    rest = re.sub(r"\s+", "%20", (url or "").strip()).partition("#")[0].lower()
    host, slash, path = re.sub(r"^[a-z][a-z0-9+.-]*://", "", rest).partition("/")
    host, mark, query = host.partition("?")
    labels = re.sub(r":\d*$", "", host.rpartition("@")[2]).removeprefix("www.").split(".")
    return ",".join(reversed(labels)) + ")/" + path + mark + query


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2**128)}>"


def _page_id(record_id: str) -> int:
    number = uuid.UUID(record_id.strip("<>")).int
    return number - 2**128 if number >> 127 else number


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"\s+", "%20", (url or "").strip()),
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: {_record_id(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a WARC record, with its payload (None for a revisit)."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = {k.decode().lower(): v.decode() for k, v in _HEADER.findall(head + b"\r\n")}
    block = block[: int(headers["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    sizes = {k.decode().lower(): v.decode() for k, v in _HEADER.findall(http + b"\r\n")}
    refers_to = headers.get("warc-refers-to")
    return {
        "page_id": _page_id(headers["warc-record-id"].removeprefix("<urn:uuid:")),
        "url": headers["warc-target-uri"],
        "payload_bytes": int(sizes["content-length"]),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
        "record_type": headers["warc-type"],
        "refers_to": _page_id(refers_to.removeprefix("<urn:uuid:")) if refers_to else None,
        "payload": payload if headers["warc-type"] == "response" else None,
    }


@dataclass
class CaptureIndex:
    """A written index: its folder and the sparse directory (first key, file, offset, length)."""

    folder: str
    directory: pd.DataFrame


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``folder``: key, file, offset, length.

    Of equal payloads of at least ``REVISIT_BYTES``, the one with the largest page_id is stored and
    the others refer to it. A null html is an empty payload. Each repeated row is a record of its
    own. A task that runs again writes a new file; files that the result does not name are
    left-overs of failed tasks.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digests = materialized(
        pages.select("page_id", F.sha1("payload").alias("digest"), (F.octet_length("payload") >= REVISIT_BYTES).alias("large")), "archives"
    )
    stored = digests.filter("large").groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(stored, "digest").filter("page_id <> stored and large").select("page_id", "stored").distinct()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, refers_to in batch.itertuples(index=False):
                if out is None or offset > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                member = gzip.compress(warc_record(page_id, url, bytes(payload), digest, refers_to, date), 3, mtime=0)
                out.write(member)
                rows.append((url_key(url), name, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    # ids are read as text, since pandas would turn a column of numbers and nulls into floats
    records = pages.join(revisits, "page_id", "left").select("page_id", "url", "payload", F.sha1("payload"), F.col("stored").cast("string"))
    return materialized(records.mapInPandas(write, "key string, file string, offset long, length long"), "archives")


def write_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Write ``captures`` (key, file, offset, length) as sorted compressed blocks and their directory."""
    count = captures.count()
    block_lines = max(BLOCK_LINES, -(-count // DIRECTORY_ROWS))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        name, offset, lines, blocks = f"index-{uuid.uuid4().hex}.gz", 0, [], []
        out = None

        def flush() -> None:
            nonlocal out, offset
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            block = gzip.compress("\n".join(f"{k} {rest}" for k, rest in lines).encode("utf-8", "surrogatepass"), 6, mtime=0)
            out.write(block)
            blocks.append((lines[0][0], lines[-1][0], name, offset, len(block)))
            offset += len(block)
            lines.clear()

        for batch in batches:
            for key, file, start, length in batch.itertuples(index=False):
                lines.append((key, json.dumps({"file": file, "offset": start, "length": length})))
                if len(lines) >= block_lines:
                    flush()
        if lines:
            flush()
        if out is not None:
            out.close()
        yield pd.DataFrame(blocks, columns=["first", "last", "file", "offset", "length"])

    parts = max(1, min(int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // block_lines))
    in_order = captures.repartitionByRange(parts, "key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    written = in_order.mapInPandas(write, "first string, last string, file string, offset long, length long")
    # at most DIRECTORY_ROWS full blocks, and one that is not full per partition
    directory = written.toPandas().sort_values(["first", "last"], ignore_index=True)
    return CaptureIndex(folder, directory)


def find_captures(urls: DataFrame, index: CaptureIndex) -> DataFrame:
    """Captures of each distinct URL in ``urls`` (url): key, file, offset, length.

    URLs without a capture give no row. Each block that holds a wanted key is read once.
    """
    firsts, lasts = list(index.directory["first"]), list(index.directory["last"])
    where = list(zip(index.directory["file"], index.directory["offset"], index.directory["length"]))
    folder = index.folder

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = sorted({url_key(u) for u in batch["url"]})
            found = [(b, k) for k in keys for b in range(bisect_left(lasts, k), bisect_right(firsts, k))]
            yield pd.DataFrame(found, columns=["block", "key"])

    def read(wanted: pd.DataFrame) -> pd.DataFrame:
        file, offset, length = where[wanted["block"].iloc[0]]
        store, path = _store(folder)
        with store.open_input_file(f"{path}/{file}") as source:
            lines = gzip.decompress(source.read_at(length, offset)).decode("utf-8", "surrogatepass").split("\n")
        keys = [line.partition(" ")[0] for line in lines]
        rows = []
        for key in wanted["key"]:
            for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                at = json.loads(line.partition(" ")[2])
                rows.append((key, at["file"], at["offset"], at["length"]))
        return pd.DataFrame(rows, columns=["key", "file", "offset", "length"])

    wanted = urls.select("url").mapInPandas(blocks, "block int, key string").distinct()
    return wanted.groupBy("block").applyInPandas(read, "key string, file string, offset long, length long")


def read_records(captures: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Records behind ``captures`` (file, offset, length), read by range.

    Gives page_id, url, payload_bytes, payload_digest, record_type, refers_to and, if asked for,
    payload (null for revisits).
    """
    fields = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        for batch in batches:
            for file, ranges in batch.groupby("file"):
                with store.open_input_file(f"{path}/{file}") as source:
                    rows = [parse_record(gzip.decompress(source.read_at(n, at))) for at, n in zip(ranges["offset"], ranges["length"])]
                found = pd.DataFrame(rows)[fields]
                yield found.assign(refers_to=found["refers_to"].astype("Int64"))

    # neighbours in a file are read one after the other
    by_place = captures.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    kinds = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return by_place.mapInPandas(read, kinds + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then find and read every one of them again through the capture index."""
    pages = read_table(spark, root, "pages")
    folder = run_dir(spark, "archives")
    index = write_index(write_archives(pages, f"{folder}/warc"), f"{folder}/index")
    found = read_records(find_captures(pages, index), f"{folder}/warc")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
