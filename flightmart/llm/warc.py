"""Write web pages as sharded WARC archives and read them back.

Pages are sorted by id and cut into shards of equal payload, so a rerun makes the same files on any cluster.
Which pages repeat another's payload is settled on ids and digests alone; the pages themselves are shuffled once, to
their shards.  A shard rolls over to a new file by compressed size.  Files are written under temporary names; a manifest lists
those of the attempts that succeeded, and only they are renamed into place.  Both steps can be repeated
after an executor is lost.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.common import new_folder, numbered, stored, table

#: Payload in a shard, which one task writes.
SHARD_BYTES = 128 << 20
#: A file is closed once its compressed size reaches this.
ROLL_BYTES = 32 << 20
#: Most tasks that read archives back.
READERS = 10_000
#: Every record carries this date unless another is given, so that reruns agree.
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record; a revisit holds the HTTP header only and names the record that has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed stream; digests are checked."""
    while first := file.readline():
        if first != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record starts here: {first[:40]!r}")
        head = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = file.read(int(head["Content-Length"]))
        if file.read(4) != b"\r\n\r\n" or head["WARC-Block-Digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield head, block


def revisits(digests: DataFrame, least: int) -> DataFrame:
    """Rows (page_id, sha, refers_to): the pages that repeat the payload of a page with a larger id; payloads under ``least`` bytes never count."""
    responses = digests.filter(F.col("size") >= least).groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).filter("copies > 1")
    return digests.select("page_id", "sha").join(responses, "sha").filter("page_id != refers_to").select("page_id", "sha", "refers_to").distinct()


def write_warc(pages: DataFrame, folder: str, revisit_bytes: int = 0, shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write rows (page_id, url, html) to ``folder``, a URI that all executors reach; return the manifest (file, records, bytes).

    Of pages with equal payloads of at least ``revisit_bytes`` bytes the one with the largest page_id is a response and
    the others revisit it.  A null html is an empty payload.  Repeated rows make records of their own; rows without an id are
    left out; other columns are ignored; an empty table makes an empty manifest.
    """
    rows = pages.filter("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = stored(rows.select("page_id", F.sha1("html").alias("sha"), F.octet_length("html").cast("long").alias("size")), "digests")
    # One id for each shard reaches the driver.
    placed = numbered(digests.select(F.lit(0).alias("all"), "page_id", "size"), "all", ["page_id"], "size")
    starts = placed.groupBy(F.floor(F.col("before") / shard_bytes)).agg(F.min("page_id").alias("start")).select("start").distinct()
    bounds = np.array(sorted(r.start for r in starts.collect()), np.int64)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, side="right") - 1)

    # A note before its page tells the writer that the page is a revisit.
    notes = revisits(digests, revisit_bytes).withColumn("note", F.lit(True))
    rows = rows.withColumn("note", F.lit(False)).unionByName(notes, allowMissingColumns=True).withColumn("refers_to", F.coalesce("refers_to", F.lit(0)))
    rows = rows.withColumn("shard", shard_of("page_id")).repartitionById(max(1, len(bounds)), "shard").sortWithinPartitions("page_id", F.desc("note"), "url", "html")

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        attempt, out, name, roll, count, noted = uuid.uuid4().hex, None, None, 0, 0, {}

        def close():
            size = out.tell()
            out.close()
            return pd.DataFrame([(f"{name}.{attempt}.tmp", name, count, size)], columns=["temporary", "file", "records", "bytes"])

        for batch in batches:
            for r in batch.itertuples():
                if r.note:
                    noted = {k: v for k, v in noted.items() if k[0] == r.page_id} | {(r.page_id, r.sha): r.refers_to}
                    continue
                if out is not None and out.tell() >= roll_bytes:
                    yield close()
                    out, roll = None, roll + 1
                if out is None:
                    count, name = 0, f"part-{r.shard:06d}-{roll:04d}.warc.gz"
                    out = store.open_output_stream(f"{base}/{name}.{attempt}.tmp", compression=None)
                payload = r.html.encode("utf-8", "surrogatepass")
                refers = noted.get((r.page_id, hashlib.sha1(payload).hexdigest())) if noted else None
                out.write(gzip.compress(record(r.page_id, r.url, payload, refers), 6, mtime=0))
                count += 1
        if out is not None:
            yield close()

    def commit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for r in batch.itertuples():
                if store.get_file_info(f"{base}/{r.temporary}").type != fs.FileType.NotFound:
                    store.move(f"{base}/{r.temporary}", f"{base}/{r.file}")
            yield batch[["file", "records", "bytes"]]

    spark = pages.sparkSession
    written = "temporary string, file string, records long, bytes long"
    rows.mapInPandas(write, written).write.parquet(f"{folder}/_written")
    listed = spark.read.schema(written).parquet(f"{folder}/_written")
    listed.mapInPandas(commit, "file string, records long, bytes long").write.parquet(f"{folder}/_manifest")
    return spark.read.schema("file string, records long, bytes long").parquet(f"{folder}/_manifest")


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """Rows (page_id, payload_bytes, payload_digest, record_type, refers_to, url, html) of the files in a manifest.

    Files are read as streams, a record at a time.  html is null for revisits.
    """
    # Frames of Python objects keep large ids exact beside nulls.
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        number = lambda uri: int(uri.strip("<>").rpartition(":")[2])
        for batch in batches:
            for name in batch.file:
                rows = []
                with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for head, block in read_records(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        kind, stated = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and (size, stated) != (len(payload), digest(payload)):
                            raise ValueError(f"damaged payload {head['WARC-Record-ID']}")
                        refers = head.get("WARC-Refers-To")
                        rows.append((number(head["WARC-Record-ID"]), size, stated, kind, refers and number(refers), head.get("WARC-Target-URI"),
                                     payload.decode("utf-8", "replace") if kind == "response" else None))
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=fields, dtype=object)
                            rows = []
                yield pd.DataFrame(rows, columns=fields, dtype=object)

    return manifest.select("file").repartition(min(max(1, manifest.count()), READERS)).mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and return what reading them back finds."""
    folder = new_folder(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("/") else folder.replace("file:/", "file:///", 1)
    return read_warc(write_warc(table(spark, tables_dir, "pages"), folder), folder).drop("url", "html")
