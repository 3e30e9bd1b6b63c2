"""Web archives: write captures as WARC files, read them back, and merge their indexes.

Every task writes its captures sorted by URL key and time, so each archive is a
sorted run. Payloads that repeat are stored once; later copies become revisit
records that name the stored one. The index of all archives is merged like an
external sort: entries are dealt by ranges of the key, and each range merges its
slices of the runs with a loser tree. Read in partition order, the result is one
capture history per URL, in order over the whole crawl.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from math import ceil

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.common import read, scratch, stage

#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
RECORDS_PER_ARCHIVE = 10_000
ENTRIES_PER_RANGE = 250_000
END = "\r\n"
ENTRY = "record_id long, url string, captured_at timestamp, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, position long"


def url_key(url: Column) -> Column:
    """The host's labels reversed, then path and query, without scheme, user, port and fragment: `com,example,blog)/a?b=1`."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*", ""), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest))


def _records(captures: DataFrame) -> DataFrame:
    """One WARC record per row, as text without its closing blank line."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("payload_bytes"), F.lit(END * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.col("record_id"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("refers_to"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return captures.select(F.concat(F.concat_ws(END, *headers), F.lit(END * 2), block).alias("value"))


def write_archives(captures: DataFrame, path: str) -> None:
    """Write (record_id, url, captured_at, payload) as gzipped WARC files under `path`, each sorted by URL key, time and id.

    A null payload is stored as an empty one, a null URL or time leaves out its
    header. Of equal payloads of at least 1000 bytes, the one with the largest id
    is stored and the others refer to it.
    """
    captures = captures.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumns(
        {"payload_digest": F.sha1(F.col("payload").cast("binary")), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    copied = captures.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest").agg(F.max("record_id").alias("stored"), F.count(F.lit(1)).alias("n"))
    copied = stage(copied.where("n > 1").drop("n").withColumnRenamed("payload_digest", "copied_digest"), "copied-payloads")
    captures = captures.join(copied, F.col("payload_digest") == F.col("copied_digest"), "left")
    captures = captures.withColumn("refers_to", F.when(F.col("stored") != F.col("record_id"), F.col("stored")))
    runs = captures.sortWithinPartitions(url_key(F.col("url")), "captured_at", "record_id")
    _records(runs).write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def parse_archive(data: bytes) -> Iterator[dict]:
    """The index entries of an unpacked archive, in order. Sizes and digests of stored payloads are taken from the payload itself."""
    at = 0
    while at < len(data):
        head, _, _ = data[at : (stop := data.index(b"\r\n\r\n", at))].partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split(END)[1:])
        block = data[stop + 4 : stop + 4 + int(fields["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        declared = int(http.rpartition(b"Content-Length: ")[2])
        yield {
            "record_id": int(fields["WARC-Record-ID"][13:-1]),
            "url": fields.get("WARC-Target-URI"),
            "captured_at": fields.get("WARC-Date"),
            "payload_bytes": declared if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(),
            "record_type": fields["WARC-Type"],
            "refers_to": int(fields["WARC-Refers-To"][13:-1]) if revisit else None,
            "position": at,
        }
        at = stop + 4 + len(block) + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One index entry per record of the archives under `path`, with its archive and position."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows = pd.DataFrame(parse_archive(gzip.decompress(content.as_py())))
                if len(rows):
                    rows["captured_at"] = pd.to_datetime(rows["captured_at"], utc=True).astype("datetime64[us, UTC]")
                    rows["refers_to"] = rows["refers_to"].astype("Int64")
                    rows["archive"] = name.as_py().rpartition("/")[2]
                    yield from pa.Table.from_pandas(rows, schema=ARROW_ENTRY, preserve_index=False).to_batches()

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, ENTRY)


ARROW_ENTRY = pa.schema(
    [
        ("record_id", pa.int64()), ("url", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("position", pa.int64()),
    ]
)


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each node keeps the run that lost there, so a new head replays one path."""
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    k = len(runs)
    losers = [-1] * k

    def play(winner: int) -> None:
        node = (winner + k) >> 1
        while node:
            rival = losers[node]
            if rival < 0:
                losers[node] = winner
                return
            if heads[rival] is not None and (heads[winner] is None or heads[rival] < heads[winner]):
                losers[node], winner = winner, rival
            node >>= 1
        losers[0] = winner

    for run in range(k):
        play(run)
    while k and heads[first := losers[0]] is not None:
        yield heads[first]
        heads[first] = next(runs[first], None)
        play(first)


def merge_indexes(entries: DataFrame) -> DataFrame:
    """`entries` of all archives in order of URL key, time and id, over partitions and within them; null times come first."""
    keyed = stage(entries.select(url_key(F.col("url")).alias("url_key"), "*"), "archive-entries")
    ranges = max(1, ceil(keyed.count() / ENTRIES_PER_RANGE))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        table = pa.Table.from_batches(got)
        rows = table.select(["archive", "position", "url_key", "record_id"]).to_pandas()
        rows["url_key"] = rows["url_key"].str.encode("utf-8")
        rows["time"] = table["captured_at"].cast(pa.int64()).fill_null(-(2**63)).to_numpy()
        rows["row"] = range(len(rows))
        runs = [
            zip(run["url_key"], run["time"], run["record_id"], run["row"])
            for _, run in rows.sort_values(["archive", "position"]).groupby("archive", sort=False)
        ]
        yield from table.take(pa.array([entry[-1] for entry in merge_runs(runs)], pa.int64())).to_batches()

    dealt = keyed.repartitionByRange(ranges, "url_key", "captured_at", "record_id")
    return dealt.mapInArrow(merge, keyed.schema)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, one capture a second in order of their ids, and return the merged index of the archives."""
    pages = read(spark, root, "pages")
    path = scratch(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.timestamp_seconds("page_id").alias("captured_at"), F.col("html").alias("payload")), path)
    merged = merge_indexes(read_archives(spark, path))
    return merged.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "position")
