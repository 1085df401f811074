"""WARC archives of web pages, and a merged index of their captures.

Archives are written by Spark's text writer: one record per line, with the
record end of the format as line separator.  A page whose payload was archived
before becomes a short revisit record.  Reading an archive gives a run of
captures sorted by URL key and time.  Runs are cut into key ranges; each range
merges its part of every run with a loser tree, which gives one ordered history.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm.tables import read
from pipewise.session import checkpoint_dir

END = "\r\n\r\n"
SMALLEST_REVISIT = 100  # shorter payloads are always stored whole
CRAWLED = "2024-01-01T00:00:00Z"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top-level domain down, then path and query, in lower case.

    Scheme, ``www.``, port and fragment do not count; a null URL has the key ``)/``.
    """
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?(?:www\.)?|#.*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r":\d+$", "")
    path = F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(path == "", "/").otherwise(path))


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``payload`` (null html: empty), its ``digest`` and ``size``, and ``refers_to``.

    ``refers_to`` is the smallest ``page_id`` with an equal payload of at least
    100 bytes, and null for that page itself.
    """
    pages = (
        pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
        .withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long"))
    )
    first = (
        pages.filter(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1").select("digest", "first")
    )
    return pages.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")


def record(captured: Column) -> Column:
    """One WARC record without its end; needs the columns of ``with_originals``."""
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), captured),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-URL-Key: "), url_key(uri)),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("size")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), body)


def write_archives(pages: DataFrame, path: str, *, captured: Column | None = None, per_file: int = 5_000) -> None:
    """Write gzip-compressed archives of at most ``per_file`` records below ``path``."""
    captured = F.lit(CRAWLED) if captured is None else captured
    (with_originals(pages).select(record(captured).alias("value")).write
     .option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))


def records(packed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of each record of a gzip-compressed archive, unpacked as it is read."""
    stream, held, at = zlib.decompressobj(31), bytearray(), 0

    def more() -> bool:
        nonlocal at, stream
        if stream.eof and stream.unused_data:
            rest, stream = stream.unused_data, zlib.decompressobj(31)
            held.extend(stream.decompress(rest, 1 << 20))
            return True
        part = stream.unconsumed_tail or packed[at:at + (1 << 20)]
        if not stream.unconsumed_tail:
            at += len(part)
        if not part:
            return False
        held.extend(stream.decompress(part, 1 << 22))
        return True

    while True:
        while (cut := held.find(b"\r\n\r\n")) < 0:
            if not more():
                return
        lines = held[:cut].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        size = int(headers["Content-Length"])
        while len(held) < cut + 8 + size and more():
            pass
        yield headers, bytes(held[cut + 4:cut + 4 + size])
        del held[:cut + 8 + size]


CAPTURE = ("url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, intact boolean")
KEY = ["url_key", "captured", "page_id"]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all archives below ``path``; each archive is a run in key order.

    A response's digest is computed anew; ``intact`` tells if it is the recorded
    one.  An archive is read by one task and holds a bounded number of records.
    """
    number = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, packed in zip(batch["path"], batch["content"]):
                run = []
                for head, body in records(packed):
                    told, kind = head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"]
                    digest = hashlib.sha256(body).hexdigest() if kind == "response" else told
                    size = len(body) if kind == "response" else int(head["WARC-Payload-Length"])
                    run.append((head["WARC-URL-Key"], head["WARC-Date"], number(head["WARC-Record-ID"]), head["WARC-Target-URI"],
                                size, digest, kind, number(head.get("WARC-Refers-To")), path, digest == told))
                run.sort(key=_key)
                yield _frame(run)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, CAPTURE)


def _key(row: tuple) -> tuple:
    return row[0], row[1], -1 if row[2] is None else row[2]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in CAPTURE.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64", "intact": bool})


def merge_runs(runs: list[Iterable[tuple]], key=_key) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row costs one comparison per level.

    Every inner node holds the loser of its match and the overall winner is
    passed up; after its row is taken, only the matches on its way are played
    again.  Equal keys come in the order of the runs.
    """
    sources = [iter(r) for r in runs]
    k = len(sources)
    if not k:
        return

    def pull(i: int) -> tuple:
        row = next(sources[i], None)
        return (1, (), i, None) if row is None else (0, key(row), i, row)

    rank = itemgetter(0, 1, 2)
    heads = [pull(i) for i in range(k)]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if rank(heads[a]) < rank(heads[b]) else (b, a)
    best = winners[1] if k > 1 else 0
    while heads[best][0] == 0:
        yield heads[best][3]
        heads[best] = pull(best)
        node = (best + k) // 2
        while node:
            if rank(heads[losers[node]]) < rank(heads[best]):
                losers[node], best = best, losers[node]
            node //= 2


def merged_index(captures: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and page, within and across partitions.

    The key ranges end at any row, so a URL with very many captures spans
    several.  Rows of one archive arrive in order and form the range's runs; a
    run that was split on its way counts as several.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[list[tuple]]] = {}
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                parts = runs.setdefault(row[8], [[]])
                if parts[-1] and _key(row) < _key(parts[-1][-1]):
                    parts.append([])
                parts[-1].append(row)
        out = []
        for row in merge_runs([part for name in sorted(runs) for part in runs[name]]):
            out.append(row)
            if len(out) == 10_000:
                yield _frame(out)
                out = []
        yield _frame(out)

    return captures.repartitionByRange(*[F.col(c) for c in KEY]).mapInPandas(merge, CAPTURE)


def archived_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Archive every page, read the archives back and list the captures in index order.

    The archives go to a new folder below ``path``, by default the shared
    checkpoint folder.
    """
    folder = f"{path or checkpoint_dir(spark)}/warc-{spark.sql('SELECT uuid()').first()[0]}"
    write_archives(read(spark, root, "pages"), folder)
    return merged_index(read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "intact")
