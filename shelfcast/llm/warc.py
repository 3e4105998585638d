"""Web archives: pages written as WARC records, read back, and their index merged into capture histories.

Spark's text writer writes the archives, a gzip file for each task, with the line
separator that WARC puts behind every record; so does its text reader read them,
in any store that Spark reaches. A record's stated length decides where it ends,
not the separator, which payloads may hold too.

The index of each task's captures is a sorted run. Tasks that each own a range of
URL keys and times merge the runs with a loser tree, so the table as a whole is
in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.url_rules import host_of
from shelfcast.session import run_dir

END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ORDER = ["url_key", "captured_at", "record"]
#: Index rows that a task merges, about.
MERGE_ROWS = 100_000
INDEX = "id string, url string, captured_at timestamp, record string, record_type string, payload_bytes long, payload_digest string, refers_to string"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks in the value are percent-encoded."""
    one_line = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), one_line, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, time_col: str | None = None, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Writes a record for every page into the new folder ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is stored in full, and the others as revisits of it. Rows that are
    equal throughout are one capture seen twice, so none revisits the other. Null
    payloads are empty, and null ids and URLs are left out of the header.
    ``time_col`` is a timestamp; without it, all pages count as captured now.
    """
    now = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
    stamp = now if time_col is None else F.date_format(F.to_utc_timestamp(time_col, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    text = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), stamp.alias("date"), text.alias("text"), F.sha1(text.cast("binary")).alias("digest"))
    named = F.md5(F.to_json(F.struct("id", "url", "date", "digest")).cast("binary"))
    rows = rows.withColumns({"record": F.regexp_replace(named, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"), "size": F.octet_length("text")})
    copies = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max(F.struct("id", "record")).alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(copies.drop("n"), "digest", "left")
    revisit = F.coalesce(F.col("first.record") != F.col("record"), F.lit(False))
    reply = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.when(revisit, reply).otherwise(F.concat(reply, F.col("text")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), _field("WARC-Record-ID", F.col("record")),
        _field("WARC-Date", F.col("date")), _field("WARC-Target-URI", F.col("url")), _field("Page-ID", F.col("id")),
        F.when(revisit, F.concat(_field("WARC-Profile", F.lit(IDENTICAL)), _field("WARC-Refers-To", F.col("first.record")), _field("Refers-To-Page-ID", F.col("first.id")))).otherwise(""),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), F.lit("Content-Type: application/http;msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length(block), F.lit(END),
    )
    rows.select(F.concat(head, block).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record, from what stands between separators in whole archives."""
    end, held, fields, start, stop = END.encode(), bytearray(), None, 0, 0
    for part in parts:
        held += part
        held += end
        while fields or end in held:
            if not fields:
                start = held.index(end) + len(end)
                fields = dict(line.split(": ", 1) for line in held[: start - len(end)].decode(errors="replace").split("\r\n")[1:])
                stop = start + int(fields["Content-Length"])
            if len(held) < stop + len(end):
                break
            yield fields, bytes(held[start:stop])
            del held[: stop + len(end)]
            fields = None
    if held:
        raise ValueError("an archive ends within a record")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each record; a stored payload must have its stated digest."""
    found = []
    names = ["id", "url", "date", "record", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [*[pa.string()] * 5, pa.int64(), *[pa.string()] * 2]
    ready = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)
    for fields, block in records(part for batch in batches for part in batch.column(0).to_pylist()):
        at = block.index(END.encode()) + len(END)
        size, digest = int(block[:at].rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and (len(block) - at != size or sha1(memoryview(block)[at:]).hexdigest() != digest):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} isn't what its header states")
        found.append((
            fields.get("Page-ID"), fields.get("WARC-Target-URI"), fields["WARC-Date"], fields["WARC-Record-ID"], fields["WARC-Type"], size, digest,
            fields.get("Refers-To-Page-ID"),
        ))
        if len(found) == 10_000:
            yield ready()
            found.clear()
    if found:
        yield ready()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the archives in a folder: columns as in ``INDEX``."""
    parts = spark.read.option("lineSep", END).text(folder).select(F.col("value").cast("binary"))
    found = parts.mapInArrow(_index, INDEX.replace("captured_at timestamp", "date string"))
    return found.withColumn("captured_at", F.to_timestamp("date")).drop("date")


def url_key(url: Column) -> Column:
    """The host's labels from last to first, then path and query: pages of a domain sort side by side."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), F.lit("")))


def merge_runs(runs: list[list]) -> Iterator:
    """The items of sorted runs in order, by a loser tree: each inner node keeps the run that lost there."""
    k, feeds = len(runs), list(map(iter, runs))
    heads, losers = [next(feed, None) for feed in feeds], [0] * k
    wins = lambda a, b: heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if wins(a, b) else (b, a)
        return winner

    winner = play(1) if k else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(feeds[winner], None)
        node = (winner + k) // 2
        while node:
            if wins(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if not held:
        return
    rows, runs = pa.Table.from_batches(held), {}
    columns = (rows.column(name).to_pylist() for name in (*ORDER, "place", "run"))
    for at, (*key, run) in enumerate(zip(*columns, strict=True)):
        runs.setdefault(run, []).append((*key, at))
    yield from rows.take(pa.array([item[-1] for item in merge_runs(list(runs.values()))], pa.int64())).combine_chunks().to_batches()


def merged_histories(index: DataFrame) -> DataFrame:
    """The index with ``url_key`` and ``place``, in order of key, time and record: ``place`` grows with it.

    A URL with most of the captures is spread over as many tasks as it fills. Null
    URLs have the key ``)`` and come first.
    """
    keyed = index.withColumn("url_key", url_key(F.col("url"))).sortWithinPartitions(*ORDER)
    runs = keyed.withColumns({"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).checkpoint()
    tasks = max(1, -(-runs.count() // MERGE_ROWS))
    # The shuffle mixes up what comes from different runs; by place, each run stands together again.
    ranges = runs.repartitionByRange(tasks, *ORDER, "place").sortWithinPartitions("place")
    return ranges.mapInArrow(_merge, runs.schema).withColumn("place", F.monotonically_increasing_id()).drop("run")


def capture_histories(pages: DataFrame, least_bytes: int = 1000, time_col: str | None = None, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Archives the pages in the shared folder and returns the histories read from there, with ids of their own type."""
    folder = run_dir(pages.sparkSession, "warc")
    write_archives(pages, folder, least_bytes, time_col, id_col, url_col, payload_col)
    kind = pages.select(id_col).dtypes[0][1]
    found = merged_histories(read_archives(pages.sparkSession, folder))
    return found.withColumns({name: F.col(name).cast(kind) for name in ("id", "refers_to")})
