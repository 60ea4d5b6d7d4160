"""Web archives: pages written as WARC records, read back, and indexed by URL and time.

Pages with the same content are stored once. The first is a ``response`` record, the others ``revisit``
records that refer to it. Spark's text writer puts the records into archive files: they are UTF-8 text,
and what ends a WARC record serves as its line separator.

The index is an external merge. Reading an archive yields a run of its captures, sorted by URL key and
time. The key space is split into ranges that hold about equally many captures; for each range one
task merges the runs' parts with a tree of losers. The ranges in order are the capture histories of all
URLs. A URL that holds a large share of all captures is split by time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_pages, stored, with_places
from tidemark.session import run_dir

#: Records in one archive file at most; a file is read as a whole.
ARCHIVE_RECORDS = 2_000
END_OF_RECORD = "\r\n\r\n"
#: The digits of base 32 as Spark writes them, and as digests are written.
_DIGITS, _LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

INDEX_COLUMNS = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long,"
    " payload_digest string, payload_bytes long, archive string, offset long, length long"
)


def sha1_base32(text: Column) -> Column:
    """The text's SHA-1 in bare upper-case base 32."""
    digest = F.sha1(text)
    return F.translate(
        F.concat(*[F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]), _DIGITS, _LETTERS
    )


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _record() -> Column:
    """One WARC record as text, up to what ends it."""
    response = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _line("Content-Type", "text/html; charset=utf-8"),
        _line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit("\r\n"),
        F.col("_html"),
    )
    is_response = F.col("record_type") == "response"
    block = F.when(is_response, response).otherwise(F.lit(""))
    # Line breaks in a URL would end its header line.
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.concat(
        _line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        _line("WARC-Refers-To", _record_id(F.col("refers_to"))),
    )
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", url),
        F.when(is_response, F.lit("")).otherwise(revisit),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, captured_at: Column, as_read: bool = False) -> str:
    """Write a WARC record for every row of ``pages`` and return the archives' folder.

    ``pages`` needs ``page_id``, ``url`` and ``html``; NULL html is an empty payload. Of rows with equal
    payloads the one with the smallest ``page_id`` becomes the response, NULL ids last; of rows that
    repeat an id one of them. ``captured_at`` is the time of a row's capture.
    See :func:`~tidemark.llm.tables.with_places` for ``as_read``.
    """
    spark = pages.sparkSession
    placed, place = with_places(pages, as_read)
    html = F.coalesce("html", F.lit(""))
    payloads = stored(
        placed.select(
            F.struct(F.col("page_id").isNull().alias("unknown"), F.col("page_id").alias("id"), F.col(place).alias("place")).alias("page"),
            F.octet_length(html).cast("long").alias("payload_bytes"),
            sha1_base32(html).alias("payload_digest"),
        ),
        "payloads",
    )
    same = ["payload_digest", "payload_bytes"]
    firsts = payloads.groupBy(*same).agg(F.min("page").alias("first"), F.count("*").alias("pages")).filter("pages > 1")
    revisits = stored(
        payloads.join(firsts, same).filter(F.col("page") != F.col("first")).select(
            F.col("page.place").alias("_place"), F.col("first.id").alias("refers_to")
        ),
        "revisits",
    )
    records = (
        placed.select("page_id", "url", html.alias("_html"), F.col(place).alias("_at"), captured_at.alias("captured_at"))
        .join(revisits, F.col("_at") == F.col("_place"), "left")
        .withColumn("record_type", F.when(F.col("_place").isNull(), "response").otherwise("revisit"))
        .withColumn("payload_bytes", F.octet_length("_html").cast("long"))
        .withColumn("payload_digest", sha1_base32(F.col("_html")))
    )
    folder = run_dir(spark, "archives")
    records.select(_record().alias("value")).write.option("lineSep", END_OF_RECORD).option(
        "maxRecordsPerFile", ARCHIVE_RECORDS
    ).text(folder)
    return folder


def url_key(url: str) -> str:
    """The URL as a sort key: the host from its top-level domain down, then port, path and query, in lower case."""
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url.lower()
    where = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return f"{where}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _page_of(record_id: str) -> int | None:
    digits = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archive(archive: str, content: bytes) -> list[tuple]:
    """The captures in an archive file, as rows of the index. A payload that doesn't fit its digest is an error."""
    captures, at = [], 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")[1:]
        header = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        length = int(header["Content-Length"])
        digest, size = header["WARC-Payload-Digest"].removeprefix("sha1:"), int(header["X-Payload-Length"])
        if header["WARC-Type"] == "response":
            payload = content[content.index(b"\r\n\r\n", start) + 4 : start + length]
            size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if found != digest:
                raise ValueError(f"{archive}: the record at {at} is damaged")
        refers_to = _page_of(header["WARC-Refers-To"]) if "WARC-Refers-To" in header else None
        url = header["WARC-Target-URI"]
        captures.append((
            url_key(url), header["WARC-Date"], _page_of(header["WARC-Record-ID"]), url, header["WARC-Type"],
            refers_to, digest, size, archive, at, start + length - at,
        ))
        at = start + length + len(END_OF_RECORD)
    return captures


def _order(capture: Sequence) -> tuple:
    """Captures sort by URL key, time and page; an unknown page comes last."""
    return capture[0], capture[1], capture[2] is None, capture[2] or 0


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, content in zip(batch["path"], batch["content"], strict=True):
            captures = sorted(read_archive(archive.as_py(), content.as_py()), key=_order)
            yield _as_batch(captures)


def _as_batch(captures: list[Sequence]) -> pa.RecordBatch:
    fields = [field.split() for field in INDEX_COLUMNS.split(",")]
    types = {"string": pa.string(), "long": pa.int64()}
    columns = zip(*captures, strict=True) if captures else [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields, strict=True)],
        [name for name, _ in fields],
    )


def merge_runs(runs: Sequence[Sequence]) -> Iterator[Sequence]:
    """Merge sorted runs of captures with a tree of losers.

    Each run is a leaf. An inner node keeps the run that lost there, and the overall winner is known.
    After its capture is taken, only the nodes on the way from its leaf to the top are played again.
    """
    width = len(runs)
    places = [0] * width

    def front(run: int) -> tuple:
        """What a run competes with; an exhausted one loses to all others."""
        done = places[run] == len(runs[run])
        return (done,) if done else (done, *_order(runs[run][places[run]]), run)

    fronts = [front(run) for run in range(width)]
    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (one, other) if fronts[one] <= fronts[other] else (other, one)
    winner = winners[1] if width > 1 else 0
    while width and not fronts[winner][0]:
        yield runs[winner][places[winner]]
        places[winner] += 1
        fronts[winner] = front(winner)
        node = (winner + width) // 2
        while node:
            if fronts[losers[node]] < fronts[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of runs that fell into one range; rows of a run come one after another."""
    runs: dict[str, list[Sequence]] = {}
    for batch in batches:
        for capture in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            runs.setdefault(capture[8], []).append(capture)
    merged = merge_runs(list(runs.values()))
    while captures := list(islice(merged, 10_000)):
        yield _as_batch(captures)


def capture_index(spark: SparkSession, archives: str) -> DataFrame:
    """All captures in a folder of archives, in the order of their URL keys and times.

    Returns ``url_key``, ``captured_at``, ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and where the record lies: ``archive``, ``offset``, ``length``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives).select("path", "content")
    runs = stored(files.mapInArrow(_runs, INDEX_COLUMNS), "capture-runs")
    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id")
    return ranges.sortWithinPartitions("archive", "url_key", "captured_at", F.col("page_id").asc_nulls_last()).mapInArrow(
        _merged, INDEX_COLUMNS
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is found in the archives, in the order of the capture histories.

    The table has no capture times. Pages are numbered as they were crawled, so a page's number
    stands for the second of its capture.
    """
    captured_at = F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(10**9)))
    archives = write_archives(read_pages(spark, folder), captured_at, as_read=True)
    return capture_index(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )
