"""Web archives (WARC) written in sorted shards and read back.

Pages are sorted by id into shards whose bounds follow from a hashed sample, so a
rerun writes the same files whatever the cluster looks like.  Repeated payloads are found by digest
alone; a note about each travels to its page's shard, so that the pages themselves are
shuffled once.  Each shard is a task, which writes the
records to temporary names, rolls to the next file at a compressed size and renames each
full file.  The manifest, written last, lists the files that count; what a lost
task left behind is never read.

Files are opened with ``pyarrow.fs``: the folder may be any URI that it knows and all executors reach.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SAMPLED_PER_SHARD = 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to long, html string")


def repeated_payloads(rows: DataFrame, least_bytes: int) -> DataFrame:
    """``(page_id, digest, refers_to)`` of repeats among ``rows(page_id, html, digest)``: the smallest page_id with the payload.

    Pages without an id can refer to others, but none refers to them.
    """
    large = rows.filter(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    firsts = (large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"),
                                           F.count_if(F.col("page_id").isNull()).alias("unnamed"))
              .filter("refers_to < last or refers_to is not null and unnamed > 0").drop("last", "unnamed"))
    return large.join(firsts, "digest").filter("page_id > refers_to or page_id is null").distinct()


def record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response or revisit record with regenerated headers; without a page id it has no ``Page-ID``."""
    payload = html.encode()
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {digest}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"[^!-~]", lambda c: quote(c[0]), url) if url else (
        f"urn:sha256:{digest}" if page_id is None else f"urn:page:{page_id}")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(target if page_id is None else page_id),
        "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        **({} if page_id is None else {"Page-ID": page_id}),
        **({} if refers_to is None else {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(refers_to),
                                         "Refers-To-Page-ID": refers_to}),
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class _ShardFile:
    """A growing archive file under a temporary name."""

    def __init__(self, folder: str, name: str):
        self.store, path = fs.FileSystem.from_uri(folder)
        self.name, self.final = name, f"{path}/data/{name}"
        self.temporary = f"{path}/temporary/{name}.{uuid.uuid4().hex}"
        self.store.create_dir(f"{path}/temporary")
        self.store.create_dir(f"{path}/data")
        self.out, self.records, self.size = self.store.open_output_stream(self.temporary, compression=None), 0, 0

    def add(self, content: bytes) -> None:
        packed = gzip.compress(content, compresslevel=4, mtime=0)
        self.out.write(packed)
        self.records += 1
        self.size += len(packed)

    def commit(self) -> pa.RecordBatch:
        """Give the file its name; another attempt of the task may have left the same file there."""
        self.out.close()
        if self.store.get_file_info(self.final).size == self.size:
            self.store.delete_file(self.temporary)
        else:
            self.store.move(self.temporary, self.final)
        return pa.record_batch([[self.name], [self.records], [self.size]], ["file", "records", "bytes"])


def write(pages: DataFrame, folder: str, shard_bytes: int = 1 << 27, file_bytes: int = 1 << 26,
          least_bytes: int = 100, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` to a new ``folder`` and return its manifest.

    A null html is an empty payload, a null url gets a name from the page id or, without
    one, from the payload.  Pages without an id are spread over the shards by payload.  Payloads of
    ``least_bytes`` or more are stored once; rows with the same page_id and payload are all stored.
    ``shard_bytes`` is the uncompressed text per shard, ``file_bytes`` the compressed size at which a
    file is full.  Manifest: ``(file, records, bytes)``.
    """
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    shards = int(total // shard_bytes) + 1
    sample = (pages.select("page_id").dropna().orderBy(F.xxhash64("page_id"), "page_id")
              .limit(_SAMPLED_PER_SHARD * shards).toPandas())
    ids = np.sort(sample.page_id.to_numpy(np.int64))
    bounds = ids[np.arange(1, shards) * len(ids) // shards] if len(ids) else ids

    @F.pandas_udf("int")
    def shard(page_id):
        import pandas as pd
        return pd.Series(np.searchsorted(bounds, page_id.to_numpy(), side="right"))

    def write_shards(batches):
        file, now, number, noted, known = None, None, 0, None, None
        for batch in batches:
            for own, page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if html is None:  # a note on the pages that follow with the same id and payload
                    noted, known = (page_id, digest), refers_to
                    continue
                refers_to = known if noted == (page_id, digest) else None
                if file and (own != now or file.size >= file_bytes):
                    yield file.commit()
                    file = None
                number = 0 if own != now else number + (file is None)
                now = own
                file = file or _ShardFile(folder, f"part-{own:06}-{number:05}.warc.gz")
                file.add(record(page_id, url, html, digest, refers_to, date))
        if file:
            yield file.commit()

    unnamed = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")
    # The function gets no null, which would turn the ids beside it into floating-point numbers.
    placed = F.when(F.col("page_id").isNull(), unnamed).otherwise(shard(F.coalesce("page_id", F.lit(0))))
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    (rows.unionByName(repeated_payloads(rows, least_bytes), allowMissingColumns=True).withColumn("shard", placed)
     .repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url")
     .select("shard", "page_id", "url", "html", "digest", "refers_to")
     .mapInArrow(write_shards, "file string, records long, bytes long").write.parquet(f"{folder}/manifest"))
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _records(stream):
    """``(headers, block)`` of each record."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the files in the folder's manifest, one row each.

    Block digests are checked.  ``html`` is null in revisits, and everywhere without ``payloads``.
    """
    def read_files(batches):
        names, kinds = zip(*[(f.split()[0], {"long": pa.int64(), "string": pa.string()}[f.split()[1]])
                             for f in _RECORD.split(", ")])
        store, path = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows: list[tuple] = []
            size = 0
            with store.open_input_stream(f"{path}/data/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for headers, block in _records(stream):
                    if headers["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
                        raise ValueError(f"{name}: a record of page {headers.get('Page-ID')} is damaged")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    page_id, refers_to = headers.get("Page-ID"), headers.get("Refers-To-Page-ID")
                    rows.append((page_id and int(page_id), headers["WARC-Target-URI"], headers["WARC-Type"],
                                 headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 int(http.rpartition(b":")[2]), refers_to and int(refers_to),
                                 payload.decode() if payloads and not refers_to else None))
                    size += len(block)
                    if size > 1 << 24:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, min(files.count(), 10_000)), "file").mapInArrow(read_files, _RECORD)
