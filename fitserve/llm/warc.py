"""Writing web pages as WARC archives and reading archives back.

Records are composed as text columns and written with Spark's text writer, so archives lie
wherever Spark can write. Pages with the same payload are stored once: one record holds it
and the others refer to that record.

A reader cannot trust the words that begin a record, as a payload may contain them too. Many
tasks therefore list every place where a record might begin and where it would end if it did;
following these links from the start of the file, in jumps that double their length, leaves the
true records. Files are read in ranges, so one archive of any size is read by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitserve.sources.tables import read_table
from fitserve.workspace import run_path, staged

_LINE = "\r\n"
_PAGE = "urn:page:"
# Records begin with this at the start of a line; archives are cut there.
_MAGIC = b"WARC/1."
_BREAK = b"\n" + _MAGIC
_BEGIN = re.compile(rb"(?:WARC/1\.)?[01]\r\n")
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*0*(\d{1,15})[ \t]*(?:\r\n|$)", re.IGNORECASE)
RECORDS = ("file string, offset long, headers map<string,string>, "
           "http_headers map<string,string>, payload binary")
_RECORDS = pa.schema([
    ("file", pa.string()), ("offset", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())),
    ("http_headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit(""))


def refer_to_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``digest`` (SHA-1 of the payload), ``bytes`` and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id
    keeps its payload and the others refer to it. Payloads are compared by their SHA-256, as
    different ones with the same SHA-1 can be made. Only digests and ids are grouped. The groups
    of several pages are written first, so that Spark knows their size and moves the pages
    themselves only where the groups are too many to send to every task.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.withColumns({"digest": F.sha1(payload), "bytes": F.octet_length(payload)})
    # Small pages match nothing; their keys differ, so that they don't meet in one task.
    pages = pages.withColumn("content", F.when(F.col("bytes") >= least_bytes, F.sha2(payload, 256))
                             .otherwise(F.col("page_id").cast("string")))
    shared = staged(pages.where(F.col("bytes") >= least_bytes).groupBy("content")
                    .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
                    .where("copies > 1").select("content", "holder"), "shared_payloads")
    refers = F.when(F.col("page_id") != F.col("holder"), F.col("holder"))
    return pages.join(shared, "content", "left").withColumn("refers_to", refers).drop("holder", "content")


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 1000,
               records_per_file: int = 2000) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    The payload is the html in UTF-8 behind an HTTP header; null html is an empty payload, a
    null url leaves its header out, and control characters in a url are percent-encoded.
    Other columns are ignored, repeated rows are written each, and an empty table writes no
    records. Copies become revisit records, see :func:`refer_to_copies`.
    A file holds at most ``records_per_file``.
    """
    pages = refer_to_copies(pages.select("page_id", "url", "html"), least_bytes)
    revisit = F.col("refers_to").isNotNull()
    digest = F.concat(F.lit("sha1:"), "digest")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"),
                    _header("Content-Length", F.col("bytes").cast("string")), F.lit(_LINE))
    block = F.concat(http, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE}"), page, F.lit(">"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", digest),
        _header("WARC-Refers-To", F.concat(
            F.lit(f"<{_PAGE}"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_LINE), block, F.lit(f"{_LINE}\r"))
    # The writer ends each record with the last line feed.
    (pages.select(record.alias("value")).write.option("lineSep", "\n")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def record_span(piece: bytes) -> int | None:
    """How far after the start of ``piece`` the next record begins, if a record begins there.

    ``piece`` is what stands between two places that look like the beginning of a record.
    """
    if not _BEGIN.match(piece):
        return None
    end = piece.find(b"\r\n\r\n")
    if end < 0:
        # A block that itself begins like a record takes the last byte of the header's end with it.
        if not piece.endswith(b"\r\n\r"):
            return None
        end = len(piece) - 3
    length = _LENGTH.search(piece, 0, end + 2)
    return end + 4 + int(length[1]) + 4 if length else None


def _targets(begins: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """The place in ``begins`` that each of ``nexts`` leads to, or their number for none."""
    places = np.searchsorted(begins, nexts)
    hits = begins[np.minimum(places, len(begins) - 1)] == nexts
    return np.where(hits, places, len(begins))


def reachable(begins: np.ndarray, nexts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which candidates are reached from those marked in ``entries``.

    Pointer jumping: every round marks what the marked ones jump to and doubles the jumps.
    """
    size = len(begins)
    if not size:
        return entries
    jump = np.append(_targets(begins, nexts), size)
    marked = np.append(entries, False)
    while (jump[:size] < size).any():
        marked[jump[marked]] = True
        jump = jump[jump]
    return marked[:size]


def exits(begins: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """Where the chain from each candidate leaves the candidates."""
    places = np.arange(len(begins))
    jump = _targets(begins, nexts) if len(begins) else places
    last = np.where(jump < len(begins), jump, places)
    while (last[last] != last).any():
        last = last[last]
    return nexts[last]


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut wherever a record might begin.

    Spark reads ranges of the files in parallel: a piece begins ``at`` bytes after the first one of
    the range that begins at ``range``. ``span`` is that of :func:`record_span`.
    """
    text = spark.read.option("lineSep", _BREAK.decode()).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("range"), F.col("value").cast("binary").alias("data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, end = None, 0
        for batch in batches:
            at, spans = [], []
            for *here, data in zip(batch["file"].to_pylist(), batch["range"].to_pylist(), batch["data"]):
                if here != place:
                    place, end = here, 0
                data = data.as_py()
                at.append(end)
                spans.append(record_span(data))
                end += len(data) + len(_BREAK)
            yield pa.record_batch({name: batch[name] for name in batch.schema.names} | {
                "at": pa.array(at, pa.int64()), "span": pa.array(spans, pa.int64())})

    return text.mapInArrow(run, "file string, file_size long, range long, data binary, at long, span long")


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _range_exits(table: pa.Table) -> pa.Table:
    table = table.filter(pa.compute.field("next") <= pa.compute.field("file_size")).sort_by("begin")
    return table.select(["file", "begin"]).append_column(
        "exit", pa.array(exits(_column(table, "begin"), _column(table, "next"))))


def _file_entries(table: pa.Table) -> pa.Table:
    table = table.sort_by("begin")
    begins = _column(table, "begin")
    return table.select(["file", "begin"]).filter(
        pa.array(reachable(begins, _column(table, "exit"), begins == 0)))


def _range_owners(table: pa.Table) -> pa.Table:
    table = table.sort_by("begin")
    begins, nexts = _column(table, "begin"), _column(table, "next")
    kept = reachable(begins, nexts, _column(table, "entry").astype(bool))
    last = np.maximum.accumulate(np.where(kept, np.arange(len(kept)), -1))
    for name, values in (("owner", begins), ("owner_next", nexts)):
        table = table.append_column(name, pa.array(np.where(last < 0, -1, values[last])))
    return table.drop_columns(["entry", "next"])


def _unlike_one_record(placed: DataFrame) -> DataFrame:
    """The pieces that aren't just one record, with the record that they are a part of: its place is
    ``owner`` and its successor's ``owner_next``; both are null for what is part of no record.

    Chains are followed within each range first. What is left of a file is one link for each place
    where a chain enters a range; jumping along these from the file's start tells where the true
    chain enters, and so which candidates of a range are records.
    """
    links = staged(placed.groupBy("file", "range").applyInArrow(
        _range_exits, "file string, begin long, exit long"), "archive_links")
    entered = links.select("file", F.col("exit").alias("begin")).distinct()
    crossing = links.join(entered, ["file", "begin"], "left_semi").union(links.where("begin = 0"))
    entries = crossing.distinct().groupBy("file").applyInArrow(_file_entries, "file string, begin long")
    marked = placed.join(entries.withColumn("entry", F.lit(True)), ["file", "begin"], "left")
    owners = staged(marked.select(
        "file", "file_size", "range", "at", "begin", "until", "next", F.coalesce("entry", F.lit(False))
        .alias("entry")).groupBy("file", "range").applyInArrow(
            _range_owners, "file string, file_size long, range long, at long, begin long, until long, "
                           "owner long, owner_next long"), "archive_records")
    # A record may go on in later ranges.
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = owners.groupBy("file", "range").agg(F.max(F.struct("owner", "owner_next")).alias("last")).select(
        "file", "range", F.max("last").over(earlier).alias("last"))
    own = F.struct("owner", "owner_next")
    parts = owners.join(carried, ["file", "range"]).select(
        "file", "file_size", "range", "at", "begin", "until",
        F.when(F.col("owner") >= 0, own).otherwise(F.col("last")).alias("record"))
    whole = F.col("record.owner_next") <= F.col("file_size")
    alone = whole & (F.col("record.owner") == F.col("begin")) & (F.col("record.owner_next") <= F.col("until"))
    part = whole & (F.col("record.owner") >= 0) & (F.col("begin") < F.col("record.owner_next"))
    return (parts.where(~F.coalesce(alone, F.lit(False)))
            .select("file", "range", "at", F.when(part, F.col("record.owner")).alias("owner"),
                    F.when(part, F.col("record.owner_next")).alias("owner_next"), F.lit(True).alias("other")))


def _headers(data: bytes) -> dict[str, str]:
    lines = [line.partition(b":") for line in data.split(b"\r\n") if b":" in line]
    return {name.decode("utf-8", "replace").lower(): value.strip().decode("utf-8", "replace")
            for name, _, value in lines}


def _read(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers, HTTP headers and payload of a record without its closing line ends."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers, http = _headers(head), {}
    if headers.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _headers(head)
    return headers, http, block


def read_warc(spark: SparkSession, folder: str, payload_bytes_at_once: int = 1 << 25) -> DataFrame:
    """Read uncompressed archives of any size: a row per record with its headers (names in lower case).

    ``payload`` is the record's content behind its HTTP headers if it has them. Bytes that no chain
    of records from the file's start reaches are not records, nor is one that the file's end cuts
    short. A folder without records gives no rows.
    """
    pieces = staged(_pieces(spark, folder), "archive_pieces", compression="zstd")
    size = F.octet_length("data") + len(_BREAK)
    before = Window.partitionBy("file").orderBy("range")
    ranges = staged(pieces.groupBy("file", "range").agg(F.sum(size).alias("bytes")).select(
        "file", "range", (F.sum("bytes").over(before) - F.col("bytes")).alias("from")), "archive_ranges")
    start = F.col("from") + F.col("at")
    # All but a file's first piece lack the magic word that they were cut at.
    lacking = F.when(start == 0, 0).otherwise(len(_MAGIC))
    # A file's first piece must have it, and no other may have it twice. What begins no record
    # leads beyond the file.
    magic = F.substring("data", 1, len(_MAGIC)) == F.lit(_MAGIC)
    located = pieces.join(ranges, ["file", "range"]).withColumn("begin", start - lacking)
    placed = located.select(
        "file", "file_size", "range", "at", "begin", (start + size - len(_MAGIC)).alias("until"),
        F.coalesce(F.when(magic == (start == 0), start + F.col("span")), F.col("file_size") + 1)
        .alias("next"))
    others = staged(_unlike_one_record(placed), "archive_parts")
    joined = located.join(others, ["file", "range", "at"], "left")
    alone = joined.where("other is null").select(
        "file", "begin", (start + F.col("span")).alias("next"), F.array("data").alias("parts"))
    split = (located.drop("begin").join(others.where("owner is not null"), ["file", "range", "at"])
             .groupBy("file", F.col("owner").alias("begin"), F.col("owner_next").alias("next"))
             .agg(F.array_sort(F.collect_list(F.struct("range", "at", "data")))["data"].alias("parts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for file, begin, end, parts in zip(*batch.columns):
                begin = begin.as_py()
                record = (_MAGIC if begin else b"") + _BREAK.join(parts.as_py())
                rows.append((file.as_py(), begin, *_read(record[:end.as_py() - begin - 4])))
                held += len(rows[-1][-1])
                if held >= payload_bytes_at_once:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return alone.unionByName(split).mapInArrow(run, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    file, offset, headers, http, payload = zip(*rows)
    columns = [file, offset, [list(item.items()) for item in headers],
               [list(item.items()) for item in http], payload]
    return pa.record_batch([pa.array(column, field.type)
                            for column, field in zip(columns, _RECORDS)], schema=_RECORDS)


def page_records(archive: DataFrame) -> DataFrame:
    """What the records of written pages say about each page.

    Size and digest are those of the full payload: computed from a response's payload and
    read from a revisit's headers.
    """

    def page(header: str) -> Column:
        text = F.regexp_extract(F.col("headers")[header], f"<{_PAGE}(-?[0-9]+)>", 1)
        return text.try_cast("long")

    revisit = F.col("headers")["warc-type"] == "revisit"
    stated = F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)
    length = F.col("http_headers")["content-length"].cast("long")
    return archive.select(
        page("warc-record-id").alias("page_id"),
        F.when(revisit, length).otherwise(F.octet_length("payload")).cast("long")
        .alias("payload_bytes"),
        F.when(revisit, stated).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"))


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the whole ``pages`` table as archives and read them back.

    ``folder`` defaults to a new one in the shared folder.
    """
    folder = folder or run_path(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), folder)
    return page_records(read_warc(spark, folder))
