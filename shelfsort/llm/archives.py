"""Web pages as WARC archives: written by Spark's text writer, read back in parts.

An archive is one file of records end to end, so a reader that starts in its middle cannot know
whether the marker it meets opens a record or stands inside a page.  Every marker is therefore a
candidate.  Each states where its successor begins, and only candidates that this chain reaches from
the start of the file are records."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsort.operators.components import stored_step
from shelfsort.session import new_run_folder, ship_package

MARKER = "WARC/1.1\r\n"  # how every record begins
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESPONSE, REVISIT = "response", "revisit"
_ID = "urn:page:"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_FIELDS = ("record_id string, record_type string, refers_to string, url string, payload_bytes long, "
           "payload_digest string, intact boolean")
_PIECE = f"file string, block long, at long, length long, span long, run long, whole boolean, {_FIELDS}"


def sha1_base32(text: Column) -> Column:
    """The SHA-1 of a text's bytes in upper-case base 32, without padding."""
    digits = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", least: int = 0) -> None:
    """Write one record for each page to WARC files in ``folder``, one or more for each task.

    Of pages with equal payloads of at least ``least`` bytes, that with the smallest key is a response
    and the others are revisits that refer to it; they carry no payload.  Rows that repeat the
    smallest key are responses too, as are rows without a key.  A null payload is empty, a null URL is
    left out.  Other columns are not read."""
    spark = pages.sparkSession
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("same", F.struct(F.sha1("payload").alias("sha"), F.xxhash64("payload").alias("hash")))
    # Only digests are compared, and where few payloads repeat, Spark sends those to the pages.
    repeated = stored_step(
        rows.where(F.octet_length("payload") >= least).groupBy("same").agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .where("first < last").select("same", "first"), f"{new_run_folder(spark, 'archive')}/repeated")
    rows = rows.join(repeated, "same", "left").withColumn("target", F.when(F.col("first") != F.col("key"), F.col("first")))
    revisit = F.col("target").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("payload"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    head = F.concat_ws(
        "\r\n",
        line("WARC-Type", F.when(revisit, REVISIT).otherwise(RESPONSE)),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(F.col("payload")))),
        line("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("target").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        line("Content-Length", size.cast("string")), F.lit(""), F.lit(""))
    record = F.concat(F.lit(MARKER), head, http, F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n"))
    rows.select(record.alias("value")).write.option("lineSep", "\r\n").text(folder)


def _headers(data: bytes) -> dict[str, str]:
    """Names (in lower case) and values of header lines."""
    lines = (line.partition(b":") for line in data.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, colon, value in lines if colon}


def _record_size(data: bytes) -> tuple[dict[str, str], int, int]:
    """Headers of the record that ``data`` opens, where its content begins and how long that is
    (-1 if this is no record)."""
    end = data.find(b"\r\n\r\n")
    headers = _headers(data[:end]) if end >= 0 else {}
    length = headers.get("content-length", "")
    return headers, end + 4, int(length) if length.isascii() and length.isdigit() and len(length) < 16 else -1


def _record_fields(headers: dict[str, str], content: bytes) -> tuple:
    """The values of ``_FIELDS`` for a whole record."""
    http, _, payload = content.partition(b"\r\n\r\n")
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    kind, target = headers.get("warc-type"), headers.get("warc-refers-to")
    if kind == REVISIT:
        length = _headers(http).get("content-length", "")
        size, digest, intact = int(length) if length.isdigit() else None, stated, None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        intact = digest == stated if stated else None
    return (_bare(headers.get("warc-record-id")), kind, _bare(target), headers.get("warc-target-uri"), size, digest, intact)


def _bare(name: str | None) -> str | None:
    return None if name is None else name.strip("<>").removeprefix(_ID) or None


def _pieces(text: DataFrame, with_bytes: bool = False) -> DataFrame:
    """What stands between markers, with its place in the block of the file that a task reads.

    A piece that opens a record states its ``span`` from marker to successor.  Pieces that follow
    each other as successors form a ``run``, so only its ends need to be linked to other runs."""
    schema = _PIECE + (", bytes binary" if with_bytes else "")
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    arrow = pa.schema([(field.split()[0], kinds[field.split()[1]]) for field in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, at, run, due = None, 0, 0, 0
        for batch in batches:
            rows = []
            for file, block, data in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "value")), strict=True):
                if (file, block) != place:
                    place, at, run, due = (file, block), 0, 0, -1
                headers, begin, size = _record_size(data) if at or block else ({}, 0, -1)
                whole = 0 <= size <= len(data) - begin
                span = len(MARKER) + begin + size + 4 if size >= 0 else None
                run += at != due
                due = at + span if span else -1
                fields = _record_fields(headers, data[begin:begin + size]) if whole else (None,) * 7
                rows.append((file, block, at, len(data) + len(MARKER), span, run, whole, *fields, *([data] if with_bytes else [])))
                at += len(data) + len(MARKER)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), arrow.types, strict=True)], names=names) \
                if rows else pa.RecordBatch.from_pylist([], arrow)

    return text.mapInArrow(read, schema)


def _placed(pieces: DataFrame) -> DataFrame:
    """Pieces with the place of their marker in the whole file (``start``) and their successor's."""
    blocks = pieces.groupBy("file", "block").agg(F.sum("length").alias("total"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("total").over(before), F.lit(0)) - len(MARKER)).alias("base"))
    placed = pieces.join(blocks, ["file", "block"]).withColumn("start", F.col("base") + F.col("at"))
    return placed.withColumn("next", F.col("start") + F.col("span")).drop("base")


def _reached_runs(placed: DataFrame, folder: str) -> DataFrame:
    """Runs that the chain from the start of their file leads to, and where it enters them.

    Pointers over 1, 2, 4, ... runs are followed from all runs reached so far."""
    run = F.struct("file", "block", "run")
    heads = placed.where("span is not null")
    exits = heads.groupBy(run.alias("run")).agg(F.max("next").alias("next"))
    jumps = stored_step(
        heads.select(run.alias("to"), F.col("start").alias("entry"))
        .join(exits, (F.col("to.file") == F.col("run.file")) & (F.col("entry") == F.col("next")))
        .select("run", "to", "entry"), f"{folder}/links")
    reached = stored_step(heads.where("start = 0").select(run.alias("to"), F.col("start").alias("entry")), f"{folder}/reached-0")
    step, new = 0, not jumps.isEmpty()
    while new:
        step += 1
        ahead = reached.select(F.col("to").alias("run")).join(jumps, "run").join(reached.select("to"), "to", "left_anti")
        ahead = stored_step(ahead.select("to", "entry"), f"{folder}/ahead-{step}")
        reached = stored_step(reached.union(ahead), f"{folder}/reached-{step}")
        onward = jumps.select("run", F.col("to").alias("by")).join(
            jumps.select(F.col("run").alias("by"), "to", "entry"), "by").select("run", "to", "entry")
        jumps = stored_step(onward, f"{folder}/jumps-{step}")
        new = not jumps.isEmpty()
    return reached.select("to.*", "entry")


def _reassembled(text: DataFrame, records: DataFrame, folder: str) -> DataFrame:
    """Records whose payloads hold markers, put together from their pieces.

    Their files are read again, this time with the bytes of every piece."""
    files = records.select("file").distinct()
    pieces = _placed(stored_step(_pieces(text, with_bytes=True).join(files, "file", "left_semi"), f"{folder}/bytes"))
    # Each record lies between two starts, so the last start before a piece is that of its record.
    order = Window.partitionBy("file").orderBy("start")
    owner = F.last(F.when(F.col("head"), F.struct("start", "next")), ignorenulls=True).over(order)
    owned = (pieces.select("file", "start").join(records.select("file", "start", "next", F.lit(True).alias("head")), ["file", "start"], "left")
             .select("file", "start", owner.alias("owner")).where("start < owner.next"))
    parts = pieces.select("file", "start", "bytes").join(owned, ["file", "start"]).groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("start", "bytes"))).alias("parts"))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = MARKER.encode().join(part["bytes"] for part in row["parts"])
                headers, begin, size = _record_size(data)
                if size <= len(data) - begin:  # else the file ends within the record
                    values = (row["file"], row["owner"]["start"], *_record_fields(headers, data[begin:begin + size]))
                    yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.bool_()]
    names = ["file", "start", *(field.split()[0] for field in _FIELDS.split(", "))]
    return parts.mapInArrow(put_together, f"file string, start long, {_FIELDS}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all uncompressed WARC files in ``folder``.

    Columns: ``file`` and ``start`` (where the record stands), ``record_id``, ``record_type``,
    ``refers_to`` (the record that a revisit repeats), ``url``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, computed from the bytes read or, for revisits, as stated,
    and ``intact`` (whether the stated digest is right; null where there is nothing to compare).

    Large files are read in blocks by several tasks.  Markers inside payloads are no records.  After a
    damaged record the rest of its file is not reached, and a record that the file cuts off is left out.
    An empty folder has no records."""
    ship_package(spark)
    work = new_run_folder(spark, "archive")
    text = spark.read.option("lineSep", MARKER).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("value"))
    placed = _placed(stored_step(_pieces(text), f"{work}/pieces"))
    reached = _reached_runs(placed, work)
    records = placed.join(reached, ["file", "block", "run"]).where("span is not null and start >= entry")
    columns = ["file", "start", *(field.split()[0] for field in _FIELDS.split(", "))]
    result = records.where("whole").select(columns)
    broken = stored_step(records.where("not whole").select("file", "start", "next"), f"{work}/broken")
    return result if broken.isEmpty() else result.union(_reassembled(text, broken, work).select(columns))
