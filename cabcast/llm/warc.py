"""Web archives in WARC format with a two-level index of their captures.

Captures are sorted by key: the host's labels in reverse order, the rest of the URL, and the
page id.  Each task writes one range of them, so that many captures of one URL spread, as one archive file of separately compressed
records.  Beside it lie its index, compressed in blocks of BLOCK_LINES lines, and a directory
with the first capture of each block.  Finding a capture takes a binary search for the file, one in
its directory, one in the block, and a range read of the record.

Paths may lie in any store that pyarrow's file systems reach.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.storage import new_folder, small, stored
from cabcast.llm.url_filter import host_of

#: Captures per compressed block of the index.
BLOCK_LINES = 1000
#: Payload bytes and captures after which a reading task hands on what it has.
BATCH_BYTES, BATCH_ROWS = 8 << 20, 1000


def capture_key(url: Column) -> Column:
    """``com,example,www)/path?query``: sorts pages by domain, then host, then address."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    host = F.array_join(F.reverse(F.split(host_of(url), "[.]")), ",")
    return F.coalesce(F.when(F.contains(url, F.lit("://")), F.concat(host, F.lit(")"), rest)).otherwise(
        F.concat(F.lit(")"), url)), F.lit(")"))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url, payload: bytes, refers_to) -> bytes:
    """One record; a revisit names the response it repeats and leaves out the payload."""
    body = b"" if refers_to is not None else payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": json.dumps(url)[1:-1] if url is not None else None,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to is not None else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "Payload-Length": str(len(payload)),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode("utf-8") + body + b"\r\n\r\n"


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def write_archive(pages: DataFrame, folder: str, smallest_revisit: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` below ``folder``; returns the list of files.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, that with the
    smallest id is a response and the others revisit it.  A null page is an empty payload; a
    page without an id is always a response.  Repeated rows are written repeatedly.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = small(stored(rows.where(F.length("payload") >= smallest_revisit).groupBy("digest")
                          .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
                          .where("first_id <> last_id").select("digest", "first_id"), "repeated_payloads"))
    rows = (rows.join(copies, "digest", "left").withColumn("key", capture_key(F.col("url")))
            .select("key", "page_id", "digest", "url", "payload", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        # A task that runs again writes files of its own; only those of the one that counts are listed.
        name, firsts, offset, index_offset, lines, directory = uuid.uuid4().hex, [], 0, 0, [], []
        archive = index = None
        for batch in batches:
            for row in zip(*batch.columns):
                key, page_id, _, url, payload, refers_to = (x.as_py() for x in row)
                if archive is None:
                    store.create_dir(base, recursive=True)
                    archive = store.open_output_stream(f"{base}/{name}.warc.gz", compression=None)
                    index = store.open_output_stream(f"{base}/{name}.index", compression=None)
                record = gzip.compress(_record(page_id, url, payload, refers_to), 6, mtime=0)
                archive.write(record)
                lines.append([key, page_id, offset, len(record)])
                offset += len(record)
                if len(lines) == BLOCK_LINES:
                    index_offset += _write_block(index, lines, index_offset, directory)
        if archive is not None:
            if lines:
                _write_block(index, lines, index_offset, directory)
            archive.close()
            index.close()
            with store.open_output_stream(f"{base}/{name}.directory", compression=None) as out:
                out.write(json.dumps(directory).encode())
            firsts = [directory[0]]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in firsts], pa.string()), pa.array([x[1] for x in firsts], pa.int64()),
                                          pa.array([name] * len(firsts), pa.string())], names=["first_key", "first_id", "file"])

    order = [F.col("key"), F.asc_nulls_first("page_id"), F.col("digest")]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(write, "first_key string, first_id long, file string"), "archive_files")


def _place(key: str, page_id: int | None) -> tuple:
    """Where a capture stands in the archive's order."""
    return key, page_id is not None, page_id or 0


def _write_block(index, lines: list, offset: int, directory: list) -> int:
    """Append the gathered lines as one block; returns its size and starts new lines."""
    block = gzip.compress(json.dumps(lines).encode(), 6, mtime=0)
    index.write(block)
    directory.append([*lines[0][:2], offset, len(block)])
    lines.clear()
    return len(block)


def find_captures(files: DataFrame, folder: str, urls: DataFrame) -> DataFrame:
    """All captures of the given ``url`` values, read back from the archive; if ``urls`` has a
    ``page_id`` too, those of the given pairs, which spreads a URL with many captures over tasks.

    Returns ``url``, ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits).  URLs that aren't in the archive give
    no row, and repeated ones count once.  ``files`` is what ``write_archive`` returned: one
    row per task that wrote, which every reading task searches first.
    """
    parts = sorted((_place(r["first_key"], r["first_id"]), r["file"]) for r in files.collect())
    starts = [start for start, _ in parts]
    pairs = "page_id" in urls.columns
    page_id = (F.col("page_id") if pairs else F.lit(None)).cast("long").alias("page_id")
    wanted = urls.select("url", page_id).distinct().withColumn("key", capture_key(F.col("url")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        opened = lru_cache(maxsize=4)(lambda path: store.open_input_file(f"{base}/{path}"))

        @lru_cache(maxsize=4)
        def directory(name: str) -> list:
            blocks = json.loads(opened(f"{name}.directory").read())
            return [(_place(key, page_id), offset, length) for key, page_id, offset, length in blocks]

        def ranged(path: str, offset: int, length: int) -> bytes:
            return gzip.decompress(opened(path).read_at(length, offset))

        @lru_cache(maxsize=4)
        def block(name: str, offset: int, length: int) -> list:
            return json.loads(ranged(f"{name}.index", offset, length))

        def captures(key: str, page_id: int | None) -> Iterator[tuple]:
            low = _place(key, page_id)
            high = low if pairs else (key, 2)
            # Equal places may start in the file, or block, before the first one that begins with them.
            for _, name in parts[max(0, bisect.bisect_left(starts, low) - 1):bisect.bisect_right(starts, high)]:
                blocks = directory(name)
                first = max(0, bisect.bisect_left(blocks, (low,)) - 1)
                for start, offset, length in blocks[first:bisect.bisect_right(blocks, high, key=lambda x: x[0])]:
                    lines = block(name, offset, length)
                    for at in range(bisect.bisect_left(lines, low, key=lambda x: _place(*x[:2])), len(lines)):
                        if _place(*lines[at][:2]) > high:
                            break
                        yield _parsed(ranged(f"{name}.warc.gz", *lines[at][2:]))

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for url, page_id, key in zip(*(column.to_pylist() for column in batch.columns)):
                for fields, body in captures(key, page_id):
                    target = fields.get("WARC-Target-URI")
                    if (None if target is None else json.loads(f'"{target}"')) != url:
                        continue
                    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if fields.get(name, "None>")[-5:] != "None>" else None
                    response = fields["WARC-Type"] == "response"
                    yield (url, number("WARC-Record-ID"), len(body) if response else int(fields["Payload-Length"]),
                           payload_digest(body) if response else fields["WARC-Payload-Digest"][5:], fields["WARC-Type"],
                           number("WARC-Refers-To"), body if response else None)

        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["url", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        def packed(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 7, types)], names=names)

        found, held = [], 0
        for batch in batches:
            for row in rows(batch):
                found.append(row)
                held += len(row[-1] or b"")
                if held >= BATCH_BYTES or len(found) == BATCH_ROWS:
                    yield packed(found)
                    found, held = [], 0
        yield packed(found)

    order = [F.col("key"), F.asc_nulls_first("page_id")]
    return wanted.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        find, "url string, page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and read every capture back."""
    folder = new_folder(pages.sparkSession, "archive")
    return find_captures(write_archive(pages, folder), folder, pages)
