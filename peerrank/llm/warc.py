"""Deterministic sharded WARC archives: writing and reading back.

Records are sorted by id over shards with fixed bounds. Each shard rolls to a new file by compressed
size, writes under a temporary name and renames a finished file. Only files in the manifest, which
Spark commits with its own protocol, belong to the archive, so what a lost or repeated task leaves
behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.llm.storage import shared_folder

#: Compressed bytes at which a file is closed and the next one begun.
ROLL_BYTES = 256 << 20
#: Ids that the bounds of the shards are taken from.
BOUND_SAMPLE = 20_000
MANIFEST = "file string, shard int, records long, bytes long"
RECORDS = "id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(name: int | str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, str(name))}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. All headers, lengths and digests follow from the arguments.

    With ``refers_to``, the record is a revisit: it names that record and leaves its payload out.
    Control characters and spaces in a URL are escaped; a null URL becomes about:blank. A page without an
    id is named by its URL and payload.
    """
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else "about:blank"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base32_sha1(payload)
    name = f"{target} {digest}" if page_id is None else page_id
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(name)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{base32_sha1(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}", f"Refers-To-Page-ID: {refers_to}"]
    head += [f"Page-ID: {'' if page_id is None else page_id}", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC headers, HTTP headers, payload) of each record of an archive; block digests are verified."""

    def headers(stream: BinaryIO) -> dict[str, str]:
        found = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            found[name] = value
        return found

    with gzip.GzipFile(fileobj=file) as stream:
        while (version := stream.readline()):
            if version != b"WARC/1.1\r\n":
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            warc = headers(stream)
            block = stream.read(int(warc["Content-Length"]))
            if warc["WARC-Block-Digest"] != f"sha1:{base32_sha1(block)}" or stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
            body = io.BytesIO(block)
            body.readline()
            http = headers(body)
            yield warc, http, body.read()


def _shard(pages: DataFrame, shards: int) -> Column:
    """The shard of an id. The bounds are quantiles of the ids whose hashes are the smallest, so the same
    table gives the same bounds however it is partitioned. Pages without an id are spread by their digest."""
    rows = pages.where("id IS NOT NULL").select("id").orderBy(F.xxhash64("id"), "id").limit(BOUND_SAMPLE).collect()
    ids = sorted(r[0] for r in rows)
    bounds = sorted({ids[len(ids) * k // shards] for k in range(1, shards)}) if ids else []

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(pd.Index(bounds, dtype="int64").searchsorted(ids.to_numpy("int64"), side="right"), dtype="int32")

    return F.when(F.col("id").isNull(), F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")).otherwise(
        shard(F.coalesce("id", F.lit(0))))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", *,
                  min_revisit: int = 0, roll_bytes: int = ROLL_BYTES, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` below ``folder``, and return the manifest.

    Of rows whose payloads are equal and have at least ``min_revisit`` bytes, the one with the smallest id is
    written in full and the others refer to it. A null payload counts as empty. Rows with a null id refer to
    such a page too, or are written in full where no page with an id has their payload. Identical rows give a record each; if rows of one id differ, each keeps its payload.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"))
    digests = rows.select("id", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
    first = digests.where(F.col("size") >= min_revisit).groupBy("digest").agg(F.min("id").alias("first"))
    # References travel as rows of their own beside the pages, so the payloads are shuffled only once.
    refers = (digests.join(first, "digest").where("id > first OR id IS NULL AND first IS NOT NULL").select("id", "digest", "first").distinct())
    merged = (rows.select("id", F.sha1("payload").alias("digest"), F.lit(None).cast("long").alias("first"), "url", "payload")
              .unionAll(refers.select("id", "digest", "first", F.lit(None).cast("string"), F.lit(None).cast("binary"))))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = folder.rstrip("/")

    def write(batches):
        store, base = fs.FileSystem.from_uri(root)
        out, name, shard, number, records, reference = None, "", -1, 0, 0, (None, None, None)
        content = hashlib.sha1()

        def close():
            size = out.tell()
            out.close()
            # The name follows from the content: a repeated task replaces a file with its equal.
            final = f"pages-{shard:05d}-{number:05d}-{content.hexdigest()[:12]}.warc.gz"
            store.move(f"{base}/{name}", f"{base}/{final}")
            return pd.DataFrame({"file": [final], "shard": [shard], "records": [records], "bytes": [size]})

        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if row.payload is None:
                    reference = (row.id, row.digest, int(row.first))
                    continue
                if out is not None and (row.shard != shard or out.tell() >= roll_bytes):
                    yield close()
                    out, number = None, number + 1
                if row.shard != shard:
                    shard, number = row.shard, 0
                if out is None:
                    name, records, content = f"_temporary-{uuid.uuid4().hex}", 0, hashlib.sha1()
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                first_id = reference[2] if reference[:2] == (row.id, row.digest) else None
                record = record_bytes(None if row.id is None else int(row.id), row.url, bytes(row.payload), first_id, date)
                out.write(record)
                content.update(record)
                records += 1
        if out is not None:
            yield close()

    manifest = (merged.withColumn("shard", _shard(rows, shards)).repartitionByRange(shards, "shard")
                .sortWithinPartitions("shard", "id", "digest", F.col("payload").isNotNull(), "url")
                # As texts, ids stay exact beside nulls.
                .select(F.col("id").cast("string"), "digest", F.col("first").cast("string"), "url", "payload", "shard")
                .mapInPandas(write, MANIFEST))
    manifest.write.parquet(f"{root}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{root}/manifest")


def read_archive(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of an archive's files, as RECORDS; each task streams its files record by record."""
    root = folder.rstrip("/")

    def read(batches):
        store, base = fs.FileSystem.from_uri(root)
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for pdf in batches:
            for name in pdf["file"]:
                with store.open_input_stream(f"{base}/{name}", compression=None) as file:
                    rows, held = [], 0
                    for warc, http, payload in read_records(file):
                        response = warc["WARC-Type"] == "response"
                        digest = base32_sha1(payload) if response else warc["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((int(warc["Page-ID"]) if warc["Page-ID"] else None, warc["WARC-Target-URI"], warc["WARC-Type"],
                                     len(payload) if response else int(http["Content-Length"]), digest,
                                     None if response else int(warc["Refers-To-Page-ID"]), payload if payloads else None))
                        held += len(payload)
                        if len(rows) >= 5_000 or held > 16 << 20:
                            yield _frame(rows, columns)
                            rows, held = [], 0
                    if rows:
                        yield _frame(rows, columns)

    files = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(files, "file").mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns, dtype=object).astype({"id": "Int64", "refers_to": "Int64"})


def new_archive(pages: DataFrame) -> str:
    """A fresh folder for an archive on storage that all executors share."""
    path = shared_folder(pages)
    return path if "://" in path else f"file://{path.removeprefix('file:')}"
