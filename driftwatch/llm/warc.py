"""Web archives: a deterministic, sharded WARC writer, and a reader.

Pages are sorted by key and split into shards of about equal payload, by
exact running sums, so the same pages give the same files on any cluster.
Each task writes its shards' records in key order and starts a new file when
the compressed one is full.  Files get temporary names first; the names that
finished tasks report form the manifest, and only those are moved to their
final names.  A task that runs twice therefore leaves no second file, and an
archive without a manifest isn't complete.

A page whose payload equals that of an earlier key is stored as a revisit
that refers to the earlier record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.rows import named, small_batches
from driftwatch.operators.ordered import running_sums
from driftwatch.session import materialise

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "part string, file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that a Hadoop-style address names."""
    if path.startswith("file:"):
        path = "file:///" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record with fresh headers and digests, uncompressed."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        lines += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    lines += [
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Roller:
    """Writes records to numbered files of one shard, each under a temporary name."""

    def __init__(self, folder: str, shard: int, full: int):
        self.files, self.folder = opened(folder)
        self.shard, self.full, self.number, self.out = shard, full, 0, None

    def write(self, data: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.part, self.sum, self.records, self.bytes = f"{uuid.uuid4().hex}.part", hashlib.sha256(), 0, 0
            self.out = self.files.open_output_stream(f"{self.folder}/parts/{self.part}")
        member = gzip.compress(data, 6, mtime=0)
        self.out.write(member)
        self.sum.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)
        if self.bytes >= self.full:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.out = None
            yield self.part, f"pages-{self.shard:06d}-{self.number:04d}.warc.gz", self.records, self.bytes, self.sum.hexdigest()
            self.number += 1


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload a smaller key has too."""
    sums = materialise(pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha2("html", 256).alias("digest")))
    first = sums.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to").drop("last")
    return sums.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    file_bytes: int = 1 << 24,
    shard_bytes: int = 1 << 27,
    least_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Writes ``pages`` to WARC files in the new ``folder`` and returns the manifest.

    The manifest (part, file, records, compressed bytes, SHA-256) is also
    stored in ``folder/manifest``.  A null page is an empty payload, a null
    address has no target line, and a null key has an empty record id and is
    never referred to.  Repeated rows are written each; payloads under
    ``least_revisit_bytes`` are always whole.  No rows give an empty manifest.
    ``date`` stands in every record, since pages carry none.  A shard holds
    ``shard_bytes`` of payload and is one task's work; its files end at
    ``file_bytes`` compressed.
    """
    spark = pages.sparkSession
    small_batches(spark)
    rows = pages.select(named(key).cast("long").alias("page_id"), named(url).alias("url"), F.coalesce(named(html), F.lit("")).alias("html"))
    sizes = rows.groupBy("page_id").agg(F.sum(F.octet_length("html") + F.lit(1)).alias("n"))
    shard = F.floor((F.col("cum_n") - F.col("n")) / F.lit(shard_bytes))
    shards = running_sums(sizes, [], "page_id", ["n"]).groupBy(F.col("page_id").isNull().alias("nameless"), shard.alias("shard")).agg(F.min("page_id").alias("first"), F.max("n").alias("n"))
    found = list(shards.toLocalIterator())  # a row for each shard
    bounds = np.array(sorted(r["first"] for r in found if not r.nameless)[1:], np.int64)
    nameless = sum(-(-r.n // shard_bytes) for r in found if r.nameless)  # pages without a key fill shards of their own

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(nameless + bounds.searchsorted(ids.fillna(0).astype("int64"), side="right"))

    spread = F.pmod(F.xxhash64("url", "html"), F.lit(max(1, nameless))).cast("int")
    marks = revisits(rows, least_revisit_bytes).select("page_id", "digest", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    both = rows.select("page_id", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"), "url", "html").unionByName(marks)
    # A page's marks stand just before it, so the writer needs no join on the payload.
    # Shards are dealt by number: hashing them would put several into one task.
    numbered = both.withColumn("shard", F.when(F.col("page_id").isNull(), spread).otherwise(shard_of("page_id")))
    placed = numbered.repartitionById(nameless + len(bounds) + 1, "shard").sortWithinPartitions("shard", "page_id", F.col("digest").asc_nulls_last(), "url", "html")

    files, path = opened(folder)
    files.create_dir(f"{path}/parts", recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, roller, marked, refers_to = [], None, None, {}
        names = [c.split()[0] for c in MANIFEST.split(", ")]
        for batch in batches:
            for page, digest, refers, address, text, shard in zip(*(batch[c] for c in ("page_id", "digest", "refers_to", "url", "html", "shard"))):
                page = None if pd.isna(page) else int(page)
                if page != marked:
                    marked, refers_to = page, {}
                if digest is not None:
                    refers_to[digest] = int(refers)
                    continue
                if roller is None or roller.shard != shard:
                    done += roller.close() if roller else []
                    roller = Roller(folder, int(shard), file_bytes)
                to = refers_to.get(hashlib.sha256(text.encode()).hexdigest()) if refers_to else None
                done += roller.write(record(page, address, text, to, to is not None, date))
        done += roller.close() if roller else []
        yield pd.DataFrame(done, columns=names)

    manifest = materialise(placed.mapInPandas(write, MANIFEST))

    def commit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = opened(folder)
        for batch in batches:
            for part, name in zip(batch["part"], batch["file"]):
                if files.get_file_info(f"{path}/parts/{part}").type != fs.FileType.NotFound:  # else an earlier try has moved it
                    files.move(f"{path}/parts/{part}", f"{path}/{name}")
            yield batch

    manifest.mapInPandas(commit, MANIFEST).write.parquet(f"{folder}/manifest")
    files.delete_dir(f"{path}/parts")  # made above; holds what failed tries left
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record starts here")
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if hashlib.sha256(block).hexdigest() != headers["WARC-Block-Digest"].removeprefix("sha256:") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield headers, block


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the manifest; a damaged record is an error."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = opened(folder)
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for name in batch["file"]:
                rows = []
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for head, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                        if head["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
                            raise ValueError(f"damaged payload {head['WARC-Record-ID']}")
                        rows.append((page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), length, digest, head["WARC-Type"], page_of(head.get("WARC-Refers-To"))))
                yield pd.DataFrame({n: pd.Series([r[i] for r in rows], dtype=object) for i, n in enumerate(names)})

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInPandas(read, RECORDS)  # a fixed number, which Spark doesn't merge
