"""Write captured pages to WARC files and index them by URL and time.

Each task writes one archive and sorts the index of what it wrote: a run.
All runs are then merged, range by range, by a loser tree, which gives the
capture history of every URL in one global order.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.storage import stored
from airstate.llm.token_records import arrow_address, file_system

# Captures of one range of the index, which one task merges.
RANGE_CAPTURES = 50_000
# Bytes of archives that one task reads back.
READ_BYTES = 64 * 1024 * 1024
# The last second that a record's date can name.
LAST_SECOND = 253_402_300_799
_CAPTURE = "url_key string, captured long, page_id long, file string, position long, size long"
_NAMES = [c.split()[0] for c in _CAPTURE.split(", ")]
_HEADER = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


def url_key(url: Column) -> Column:
    """A URL with its host's labels in reverse, so that a domain's pages sort together."""
    after = F.regexp_extract(url, "(?s)://(.*)", 1)
    rest = F.when(after != "", after).otherwise(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "(?s)^[^#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str, captured: int, payload: bytes, original: int | None) -> bytes:
    """One compressed record.  A page whose payload an ``original`` page holds
    already is a revisit: it names that page and leaves the payload out."""
    when = datetime.fromtimestamp(captured, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    kind = "response" if original is None else "revisit"
    content = payload if original is None else b""
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url),
        "WARC-Date": when,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    if original is not None:
        head["WARC-Refers-To"] = f"<urn:page:{original}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + content + b"\r\n\r\n") + pack.flush()


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and content of a compressed record; raises ``ValueError`` for a
    response whose payload doesn't fit its digest."""
    head, _, rest = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = {k.decode(): v.decode() for k, v in _HEADER.findall(head + b"\r\n")}
    content = rest[: int(fields["Content-Length"])]
    if fields["WARC-Type"] == "response":
        if fields["WARC-Payload-Digest"] != f"sha1:{payload_digest(content)}":
            raise ValueError("damaged record")
    return fields, content


def merge_runs(runs: list[Iterable[Any]]) -> Iterator[Any]:
    """Sorted runs as one sorted stream.

    The tree's inner nodes hold the runs that lost there; a run's next item
    only meets those on its way up, one comparison for each level.
    """
    sources = [iter(r) for r in runs]
    size = len(sources)
    heads = [next(s, None) for s in sources]

    def before(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    losers = [-1] * size

    def play(run: int) -> int:
        """Send a run up from its leaf; returns the winner, or -1 where a node
        still waits for its second run."""
        node = (run + size) // 2
        while node:
            if losers[node] == -1:
                losers[node] = run
                return -1
            if before(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(size):
        winner = max(winner, play(run)) if size > 1 else 0
    while size and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        winner = play(winner) if size > 1 else 0


def _revisits(pages: DataFrame) -> DataFrame:
    """(``page_id``, ``original``) of pages with the payload of a smaller id."""
    digests = pages.where("page_id is not null").select(
        "page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    )
    digests = stored(digests, "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    same = digests.join(first.where("n > 1"), "digest").where("page_id <> original")
    return same.select("page_id", "original").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html, and
    ``captured``, in seconds since 1970) and return the merged index.

    The index names each record's file, position and size, and ``place`` rises
    in the order of URL key, time and page.  Null URLs and pages are empty; a
    time that is null or that no four-digit year holds is 0; rows without an id
    are left out, as records are named by it.  Repeated rows are each written.
    """
    address = arrow_address(pages.sparkSession, folder)
    time = F.col("captured").cast("long")
    time = F.when(time.between(0, LAST_SECOND), time).otherwise(0)
    pages = pages.where("page_id is not null").select(
        "page_id", "url", "html", time.alias("captured"), url_key(F.col("url")).alias("k")
    )
    count = pages.count()
    ranges = pages.select("k", "captured", "page_id").repartitionByRange(
        max(1, -(-count // RANGE_CAPTURES)), "k", "captured", "page_id"
    )
    bounds = ranges.groupBy(F.spark_partition_id()).agg(F.min(F.struct("k", "captured", "page_id")))
    starts = sorted(tuple(r[1]) for r in bounds.collect())[1:]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(address)
        name, out, position, run = f"{uuid.uuid4().hex}.warc.gz", None, 0, []

        def sorted_run() -> pa.RecordBatch:
            run.sort()
            places = [bisect_right(starts, r[:3]) for r in run]
            first = [i for i, p in enumerate(places) if not i or places[i - 1] != p]
            slices = [run[a:b] for a, b in zip(first, [*first[1:], len(run)], strict=True)]
            kind = pa.struct([(n, pa.string() if n in ("url_key", "file") else pa.int64()) for n in _NAMES])
            rows = [[dict(zip(_NAMES, r, strict=True)) for r in part] for part in slices]
            return pa.RecordBatch.from_arrays(
                [pa.array([places[i] for i in first], pa.int64()), pa.array(rows, pa.list_(kind))],
                ["range", "run"],
            )

        for batch in batches:
            for page_id, url, html, captured, key, original in zip(*batch.columns, strict=True):
                if out is None:
                    system.create_dir(root)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                page, time = page_id.as_py(), captured.as_py()
                payload = (html.as_py() or "").encode()
                record = warc_record(page, url.as_py() or "", time, payload, original.as_py())
                out.write(record)
                run.append((key.as_py(), time, page, name, position, len(record)))
                position += len(record)
                if len(run) >= RANGE_CAPTURES:
                    yield sorted_run()
                    run.clear()
        if out is not None:
            out.close()
        if run:
            yield sorted_run()

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, runs in zip(*batch.columns, strict=True):
                slices = [[tuple(c.values()) for c in part] for part in runs.as_py()]
                rows = list(merge_runs(slices))
                columns = dict(zip(_NAMES, map(list, zip(*rows, strict=True)), strict=True))
                first = number.as_py() << 32
                yield pa.RecordBatch.from_pydict(
                    columns | {"place": list(range(first, first + len(rows)))}
                )

    marked = pages.join(_revisits(pages), "page_id", "left")
    marked = marked.select("page_id", "url", "html", "captured", "k", "original")
    runs = stored(marked.mapInArrow(write, f"range long, run array<struct<{_CAPTURE}>>"), "runs")
    merged = runs.groupBy("range").agg(F.collect_list("run").alias("runs"))
    return merged.mapInArrow(merge, f"{_CAPTURE}, place long")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, read in the order in which they lie:
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``url_key`` and ``place``."""
    address = arrow_address(index.sparkSession, folder)
    tasks = 1 + (index.agg(F.sum("size")).first()[0] or 0) // READ_BYTES

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(address)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, position, size in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                if file != name:
                    name, source = file, system.open_input_file(f"{root}/{file}")
                source.seek(position)
                fields, _ = parse_record(source.read(size))
                refers = fields.get("WARC-Refers-To")
                rows.append(
                    {
                        "page_id": int(fields["WARC-Record-ID"][10:-1]),
                        "payload_bytes": int(fields["X-Payload-Length"]),
                        "payload_digest": fields["WARC-Payload-Digest"][5:],
                        "record_type": fields["WARC-Type"],
                        "refers_to": int(refers[10:-1]) if refers else None,
                    }
                )
            kinds = pa.schema(
                [
                    ("page_id", pa.int64()),
                    ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()),
                    ("record_type", pa.string()),
                    ("refers_to", pa.int64()),
                ]
            )
            found = pa.RecordBatch.from_pylist(rows, kinds)
            yield pa.RecordBatch.from_arrays(
                [*found.columns, *batch.columns[3:]], [*kinds.names, "url_key", "place"]
            )

    ordered = index.repartitionByRange(tasks, "file", "position").sortWithinPartitions("file", "position")
    return ordered.select("file", "position", "size", "url_key", "place").mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, url_key string, place long",
    )
