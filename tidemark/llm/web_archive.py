"""WARC archives of web pages with a merged capture index.

Each task writes archives (one gzip member for each record) and a run: the
index lines of its captures, sorted by URL key and time. A loser tree then
merges all runs into one globally ordered capture history. Each merging task
takes a range of keys and reads only that range of every run, line by line, so
its memory doesn't depend on the number of captures.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from itertools import count
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.files import make_folder, open_to_read, open_to_write

ARCHIVE_BYTES = 1 << 30
MARKS_A_RUN = 64
OPEN_ARCHIVES = 64
CAPTURE = {
    "page_id": "long", "payload_bytes": "long", "payload_digest": "string", "record_type": "string", "refers_to": "long",
    "url_key": "string", "captured": "string", "range": "long", "place": "long",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Host names from the top domain down, then path and query: the pages of
    a site, and the captures of a page, sort side by side."""
    try:
        parts = urlsplit((url or "").strip())
        # white space would part the fields of an index line
        host = re.sub(r"\s", lambda m: quote(m[0]), (parts.hostname or "").removeprefix("www."))
    except ValueError:
        return quote(url or "", safe="/:?&=")
    path = quote(parts.path or "/", safe="/%:@!$&'()*+,;=~-._")
    return ",".join(reversed(host.split("."))) + ")" + path + (f"?{quote(parts.query, safe='/%:@!$&()*+,;=~-._?')}" if parts.query else "")


def _record(kind: str, page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if kind == "response" else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": quote(url or "", safe="/%:@!$&'()*+,;=~-._?#[]"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC fields, HTTP fields, payload) of one record."""
    fields, _, rest = data.partition(b"\r\n\r\n")
    named = lambda lines: dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])
    warc = named(fields)
    head, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, named(head), payload


def write_archives(pages: DataFrame, folder: str, smallest: int = 100, date: str = "2024-05-01T00:00:00Z") -> DataFrame:
    """Write the archives and runs of ``pages`` (page_id, url, html, and
    captured_at if it has one); returns the list of runs (run, lines, marks).

    Of pages with equal payloads of at least ``smallest`` bytes, the one with
    the smallest id is a response, the others revisit it; a page repeated
    with its id is what its first row is. A null html is an empty payload.
    Pages without a capture time were captured at ``date``."""
    make_folder(folder)
    when = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns else F.lit(None).cast("string")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), F.coalesce(when, F.lit(date)).alias("at"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    again = rows.where(F.octet_length("html") >= smallest).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(again, "digest", "left").select("page_id", "url", "html", "at", "digest", "first")

    def write(batches):
        made, lines, archive, name, at = uuid.uuid4().hex, [], None, "", 0
        numbers = count()
        for batch in batches:
            for page_id, url, html, date, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive is None or at > ARCHIVE_BYTES:
                    if archive:
                        archive.close()
                    name, at = f"pages-{made}-{next(numbers):05}.warc.gz", 0
                    archive = open_to_write(f"{folder}/{name}")
                kind = "response" if first is None or first == page_id else "revisit"
                data = gzip.compress(_record(kind, page_id, url, date, html.encode(), digest, first), 3, mtime=0)
                archive.write(data)
                stamp = re.sub(r"\D", "", date)
                lines.append(f"{url_key(url)} {stamp} {json.dumps({'id': page_id, 'file': name, 'offset': at, 'length': len(data)})}\n".encode())
                at += len(data)
        if archive is None:
            return
        archive.close()
        lines.sort()
        marks, at = [], 0
        with open_to_write(f"{folder}/{made}.run") as run:
            for i, line in enumerate(lines):
                if i % (len(lines) // MARKS_A_RUN + 1) == 0:
                    marks.append({"key": _key(line), "offset": at})
                run.write(line)
                at += len(line)
        yield pa.RecordBatch.from_pylist([{"run": f"{made}.run", "lines": len(lines), "marks": marks}])

    return rows.mapInArrow(write, "run string, lines long, marks array<struct<key:string,offset:long>>")


def _key(line: bytes) -> str:
    """URL key and time of an index line."""
    return line[: line.index(b" ", line.index(b" ") + 1)].decode()


class LoserTree:
    """Merges sorted iterators. Each inner node keeps the loser of the match
    below it, so that the next item costs one match on each level."""

    def __init__(self, runs: list[Iterator[bytes]]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        n = len(runs)
        self.losers = [-1] * max(1, n)
        for i in range(n):
            self._play(i)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x, a) < (y, b))

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = winner
                return
            if self._before(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[bytes]:
        while self.runs and self.heads[top := self.losers[0]] is not None:
            yield self.heads[top]
            self.heads[top] = next(self.runs[top], None)
            self._play(top)


def _read_range(path: str, offset: int, low: str | None, high: str | None) -> Iterator[bytes]:
    """Lines of a run with low <= key < high, from a mark at or before low."""
    with open_to_read(path) as f:
        f.seek(offset)
        rest = b""
        while data := f.read(1 << 16):
            *lines, rest = (rest + data).split(b"\n")
            for line in lines:
                key = _key(line)
                if high is not None and key >= high:
                    return
                if low is None or key >= low:
                    yield line


def _borders(runs: list, captures: int) -> list[str]:
    """Keys that cut the captures into ranges of about ``captures`` lines."""
    marks = sorted((m["key"], r["lines"] / len(r["marks"])) for r in runs for m in r["marks"])
    borders, lines = [], 0.0
    for key, n in marks:
        if lines >= captures and key != (borders[-1] if borders else marks[0][0]):
            borders.append(key)
            lines = 0.0
        lines += n
    return borders


def capture_history(runs: DataFrame, folder: str, captures_a_range: int = 20_000) -> DataFrame:
    """All captures, read back from the archives in the order of the merged
    index: (page_id, payload_bytes, payload_digest, record_type, refers_to,
    url_key, captured, range, place). (range, place) is the global order by
    URL key and time; captures of the same key and time follow by page.

    ``runs`` is what ``write_archives`` returned: a row with a few marks for
    each run, small enough for every task to know all of them."""
    spark = runs.sparkSession
    listed = runs.collect()
    borders = _borders(listed, captures_a_range)
    ranges = list(zip(count(), [None, *borders], [*borders, None]))
    marks = [(r["run"], [(m["key"], m["offset"]) for m in r["marks"]]) for r in listed]

    def merge(batches):
        for batch in batches:
            for part, low, high in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                streams = []
                for run, known in marks:
                    offset = max((o for k, o in known if low is not None and k < low), default=0)
                    if high is None or known[0][0] < high:
                        streams.append(_read_range(f"{folder}/{run}", offset, low, high))
                rows, archives = [], {}
                for place, line in enumerate(LoserTree(streams)):
                    key, captured, entry = line.decode().split(" ", 2)
                    entry = json.loads(entry)
                    if entry["file"] not in archives:
                        if len(archives) >= OPEN_ARCHIVES:
                            archives.pop(next(iter(archives))).close()
                        archives[entry["file"]] = open_to_read(f"{folder}/{entry['file']}")
                    data = archives[entry["file"]].read_at(entry["length"], entry["offset"])
                    warc, http, payload = read_record(gzip.decompress(data))
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    if warc["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"the payload of page {entry['id']} in {entry['file']} is damaged")
                    refers = re.search(r"-?\d+", warc.get("WARC-Refers-To", ""))
                    rows.append((entry["id"], int(http["Content-Length"]), digest, warc["WARC-Type"], int(refers[0]) if refers else None, key, captured, part, place))
                    if len(rows) == 5000:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)
                for archive in archives.values():
                    archive.close()

    spans = spark.createDataFrame(ranges, "part long, low string, high string").repartition(len(ranges), "part")
    return spans.mapInArrow(merge, ", ".join(f"{n} {t}" for n, t in CAPTURE.items()))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(CAPTURE)
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, CAPTURE.values(), strict=True)], list(CAPTURE))
