"""Write web pages as WARC archives with an index, and read selected records back by byte range.

Each record is a gzip member of its own.  Writing gives one index row a record:
archive, offset, length, URL and payload digest.  Reading sorts the selected
index rows by place, joins neighbouring byte ranges into one read, and never
opens an archive without a selected record.

Of records with equal payloads of at least 100 bytes the one with the smallest
id holds the payload; the others are revisit records that refer to it.  Smaller
payloads are always stored.  A null payload is empty, a null URL is left out,
and repeated rows with the id of the stored record are stored again.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.session import new_run_dir

MIN_REVISIT_BYTES = 100
SALTS = 32
JOINED_GAP = 64 << 10
READ_BYTES = 8 << 20
TASK_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, url string, digest string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload string")


def with_originals(pages: DataFrame) -> DataFrame:
    """Add digest, n_bytes and ``original``: the page that holds this payload, null for the page itself.

    A payload that a large share of pages has is dealt out by salts.
    """
    pages = (pages.withColumn("digest", F.sha2("payload", 256)).withColumn("n_bytes", F.octet_length("payload"))
             .withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS))))
    repeated = (pages.where(F.col("n_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("digest", "original", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt")))
    joined = pages.join(repeated, ["digest", "salt"], "left")
    return joined.withColumn("original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))


def record(row, captured: str) -> bytes:
    """One gzip member: a response record, or a revisit record that has only the HTTP headers."""
    payload = row.payload.encode("utf-8", "surrogatepass")
    revisit = pd.notna(row.original)
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {captured}",
               f"WARC-Payload-Digest: sha256:{row.digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(block)}"]
    headers += [f"WARC-Page-ID: {int(row.page_id)}"] if pd.notna(row.page_id) else []
    headers += [f"WARC-Target-URI: {' '.join(row.url.splitlines())}"] if row.url else []
    headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To-Page-ID: {int(row.original)}"] if revisit else []
    return gzip.compress("\r\n".join(headers).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n", 4)


def parse(member: bytes) -> tuple:
    """A record's fields in the order of RECORDS; a stored payload is measured and hashed anew."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    number = lambda name: int(fields[name]) if name in fields else None
    return (number("WARC-Page-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            number("WARC-Refers-To-Page-ID"), size, digest,
            None if revisit else payload.decode("utf-8", "surrogatepass"))


def open_folder(folder: str):
    """The folder's file system, for executors, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, captured: str | None = None) -> DataFrame:
    """Write pages (page_id, url, payload) to new archives under ``folder``; return the stored index.

    Every task writes a file with a name of its own, so a repeated task leaves an unused archive at
    worst, and the index only names complete ones.
    """
    spark = pages.sparkSession
    captured = captured or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        name, at, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
        frames = iter(frames)
        first = next(frames, None)
        if first is None:
            return
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            while first is not None:
                for row in first.itertuples():
                    member = record(row, captured)
                    out.write(member)
                    index.append((name, at, len(member), row.url, row.digest))
                    at += len(member)
                first = next(frames, None)
        yield pd.DataFrame(index, columns=["archive", "offset", "length", "url", "digest"])

    ready = with_originals(pages.select("page_id", "url", F.coalesce("payload", F.lit("")).alias("payload")))
    ready.select("page_id", "url", "payload", "digest", "original").mapInPandas(written, INDEX).write.parquet(
        f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def spans(index: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of index rows, sorted by place, that one read covers."""
    run_start, previous = 0, None
    for k, row in enumerate(index.itertuples()):
        if previous is not None and (row.archive != previous.archive
                                     or row.offset - previous.offset - previous.length > JOINED_GAP
                                     or row.offset + row.length - index.offset.iat[run_start] > READ_BYTES):
            yield index.iloc[run_start:k]
            run_start = k
        previous = row
    if previous is not None:
        yield index.iloc[run_start:]


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the selected index rows, with their payloads."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for frame in frames:
            for run in spans(frame):
                start, last = int(run.offset.iat[0]), run.iloc[-1]
                with store.open_input_file(f"{path}/{run.archive.iat[0]}") as file:
                    data = file.read_at(int(last.offset + last.length) - start, start)
                yield pd.DataFrame([parse(data[o - start:o - start + n]) for o, n in zip(run.offset, run.length, strict=True)],
                                   columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    size = index.agg(F.sum("length")).first()[0] or 0
    placed = index.repartitionByRange(size // TASK_BYTES + 1, "archive", "offset").sortWithinPartitions("archive", "offset")
    return placed.select("archive", "offset", "length").mapInPandas(read, RECORDS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder with its store named, in the folder that all executors share."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_run_dir(spark, "warc"))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(path).toUri().toString()
