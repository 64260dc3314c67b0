"""Write pages into WARC archives, read them back, and merge the capture index.

Reading an archive gives a run of captures sorted by URL key and time. The runs of all archives
merge into one ordered history: each task takes one range of keys, and a loser tree over the runs
yields the next capture with one comparison per level.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.session import materialise

#: Every record ends with these bytes; the text writer puts them between and behind records.
RECORD_END = "\r\n\r\n"
_FIELD = re.compile(rb"(?im)^([\w-]+): *(.*?)\r?$")
CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, record_type string, "
    "payload_digest string, payload_bytes long, refers_to long, archive string, offset long, "
    "run long"
)


def _base32(digests: pa.Array) -> pa.Array:
    return pa.array([base64.b32encode(x).decode() for x in digests.to_pylist()], pa.string())


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column | None = None,
    least_revisit_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per page: the page with the largest page_id among equal payloads of at
    least `least_revisit_bytes` as a response, the others as revisits of it without the payload.

    A null html is an empty payload and a null url an empty address. A page without page_id is a
    response only where no page with one has its payload; rows that repeat a page_id are written
    alike. `captured_at` is the time of capture, by default page_id seconds after 1970."""
    base32 = F.arrow_udf(_base32, "string")
    payload = F.coalesce(pages["html"], F.lit(""))
    when = captured_at if captured_at is not None else F.timestamp_seconds(F.coalesce(pages["page_id"], F.lit(0)))
    captures = pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(pages["url"], F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha1(payload.cast("binary")).alias("sha1"),
    )
    shared = materialise(
        captures.where(F.col("payload_bytes") >= least_revisit_bytes)
        .groupBy(F.col("sha1").alias("same_sha1"))
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
        .where("n > 1 and response_id is not null")
        .drop("n"),
        "equal-payloads",
    )
    revisits = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block_bytes = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\n"),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Date", F.coalesce("captured_at", F.lit(""))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            F.col("revisit"),
            F.concat(
                _line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("response_id").cast("string"), F.lit(">"))),
            ),
        ).otherwise(""),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", block_bytes.cast("string")),
        F.lit("\r\n"),
        F.col("http"),
        F.when(F.col("revisit"), "").otherwise(F.col("payload")),
    )
    (
        captures.join(shared, F.col("sha1") == F.col("same_sha1"), "left")
        .withColumns({"revisit": revisits, "http": http, "digest": base32(F.unhex("sha1"))})
        .select(record.alias("record"))
        .write.option("lineSep", RECORD_END)
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top down, then the path."""
    host, _, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")/" + path.lower()


def records(content: bytes) -> Iterator[tuple[int, dict[bytes, bytes], bytes]]:
    """Offset, header fields and block of each record of an archive."""
    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at) + 4
        fields = {k.lower(): v for k, v in _FIELD.findall(content, at, head - 2)}
        end = head + int(fields[b"content-length"])
        yield at, fields, content[head:end]
        at = end + 4


def _page(name: bytes | None) -> int | None:
    digits = (name or b"").removeprefix(b"<urn:page:").removesuffix(b">")
    return int(digits) if digits else None


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under `path`: of each archive one run, sorted by URL key,
    time and page_id. Payloads of responses are checked against their digests."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, run, content in zip(*(batch[k] for k in ("archive", "run", "content"))):
                rows = []
                for offset, fields, block in records(content.as_buffer().to_pybytes()):
                    url = fields[b"warc-target-uri"].decode()
                    digest = fields[b"warc-payload-digest"].removeprefix(b"sha1:")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind = fields[b"warc-type"].decode()
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()) != digest:
                        raise ValueError(f"damaged record at byte {offset} of {name}")
                    size = int(dict(_FIELD.findall(http + b"\r\n"))[b"Content-Length"])
                    rows.append(
                        (url_key(url), fields[b"warc-date"].decode(), _page(fields[b"warc-record-id"]), url, kind,
                         digest.decode(), size, _page(fields.get(b"warc-refers-to")), name.as_py(), offset, run.as_py())
                    )
                rows.sort(key=_order)
                yield _batch(rows)

    files = spark.read.format("binaryFile").load(path)
    return files.where("length > 0").select(
        F.col("path").alias("archive"), F.xxhash64("path").alias("run"), "content"
    ).mapInArrow(index, CAPTURE)


def _order(row: tuple) -> tuple:
    return row[0], row[1], -1 if row[2] is None else row[2]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [field.strip().split(" ") for field in CAPTURE.split(",")]
    kinds = {"string": pa.string(), "long": pa.int64()}
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields]
    )


class LoserTree:
    """Merge sorted runs. Inner nodes hold the run that lost there, so replacing the winner's
    head takes one comparison per level."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, self.n = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * self.n
        for run in range(self.n):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (_order(self.heads[a]), a) < (_order(self.heads[b]), b)

    def _play(self, winner: int) -> None:
        node = (winner + self.n) // 2
        while node:
            if self.losers[node] < 0:  # while building: wait for the other side
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.n and self.heads[self.losers[0]] is not None:
            winner = self.losers[0]
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def capture_history(runs: DataFrame, captures_per_task: int = 200_000) -> DataFrame:
    """All captures ordered by URL key, time and page_id over the partitions of the result. Time
    and page_id are part of the ranges, so a URL with very many captures spreads over tasks. There
    are as many ranges as keep each at about `captures_per_task`, which bounds a task's memory."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        by_run = [iter(list(run)) for _, run in groupby(rows, key=lambda row: row[-1])]
        del rows
        merged = iter(LoserTree(by_run))
        while block := list(islice(merged, 10_000)):
            yield _batch(block)

    stored = materialise(runs, "capture-runs")
    least = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(least, math.ceil(stored.count() / captures_per_task))
    return (
        stored.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
        .sortWithinPartitions("run", "url_key", "captured_at", "page_id")
        .mapInArrow(merge, CAPTURE)
        .drop("run")
    )
