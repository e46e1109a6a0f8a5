"""Web pages as WARC archives that can be read at any record.

Spark's text writer makes archives as one gzip stream each, because a WARC record ends with
the blank lines that the writer can put after every row.  To reach a record of such a file,
everything before it must be inflated.  :func:`normalise` therefore inflates each file once,
from start to end, writes every record as a gzip member of its own, and returns an index of
where each member lies.  :func:`read_records` then starts anywhere, on any number of tasks.
"""

from __future__ import annotations

import gzip
import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.sources.sinks import output_dir

BLANK = "\r\n\r\n"
SHARED_PAYLOAD_BYTES = 1000
TASK_BYTES = 128 * 2**20
BATCH_BYTES = 16 * 2**20
PIECES = 256
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(pages: DataFrame) -> DataFrame:
    """One WARC record, as text, for each page (page_id, url, html, any other columns).

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id is a
    ``response`` and the others are a ``revisit`` of it, without payload.  NULL html is an
    empty payload, and a page without a url stands under the address of its id.
    """
    payload = F.coalesce("html", F.lit(""))
    size, digest = F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest")
    sized = pages.select("page_id", "url", payload.alias("payload"), size, digest)
    large = F.col("size") >= SHARED_PAYLOAD_BYTES
    shared = sized.where(large).groupBy(F.col("digest").alias("shared_digest"))
    kept = shared.agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    joined = sized.join(kept, (F.col("digest") == F.col("shared_digest")) & large, "left")

    revisit = F.coalesce(F.col("page_id") < F.col("kept"), F.lit(False))
    own = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    address = F.coalesce(F.translate("url", "\r\n ", ""), own)
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    http = F.concat(F.lit(status), F.col("size").cast("string"), F.lit(BLANK))
    reference = F.format_string(f"WARC-Refers-To: <urn:page:%d>\r\nWARC-Profile: {REVISIT_PROFILE}\r\n", "kept")
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    return joined.select(
        F.concat(
            F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
            F.lit("\r\nWARC-Record-ID: <"), own,
            F.lit(">\r\nWARC-Target-URI: "), address,
            F.lit("\r\nWARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
            F.when(revisit, reference).otherwise(""),
            F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"),
            F.lit(BLANK), http, F.when(revisit, "").otherwise(F.col("payload")),
        ).alias("record")
    )


def page_id(record_id: Column) -> Column:
    """The id of a page from the id of its record, NULL if there is none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d*)>$", 1).try_cast("bigint")


def write_archives(pages: DataFrame) -> str:
    """Write the records of pages as archives of one gzip stream each and return their folder."""
    path = output_dir(pages.sparkSession, "archives")
    page_records(pages).write.option("lineSep", BLANK).option("compression", "gzip").text(path)
    return path


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of an absolute path or address, and the path within it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def header_value(head: bytes, name: str) -> str | None:
    """Value of a named field in the lines of a record's head."""
    for line in head.split(b"\r\n")[1:]:
        field, _, value = line.partition(b":")
        if field.strip().lower() == name.lower().encode():
            return value.strip().decode()
    return None


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Head and block of every record, from what stands between an archive's blank lines.

    A block may hold blank lines itself, so its length decides where it ends.
    """
    blank, rest = BLANK.encode(), b""
    while True:
        head = rest.lstrip(b"\r\n")
        while not head:
            piece = next(pieces, None)
            if piece is None:
                return
            head = piece.lstrip(b"\r\n")
        size = int(header_value(head, "Content-Length"))
        parts = [next(pieces, b"")]
        read = len(parts[0])
        while read < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("the archive ends inside a record")
            parts += [blank, piece]
            read += len(blank) + len(piece)
        block = b"".join(parts)
        yield head, block[:size]
        rest = block[size:]


def normalise(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite archives that are one gzip stream each so that every record is its own member.

    Returns the index (archive, offset, length), one row for each record.  A task writes an
    archive under a new name, so the index names complete archives only, even if an executor
    is lost and its task runs again.
    """
    folder, index = output_dir(spark, "record_archives"), output_dir(spark, "record_index")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root)
        pieces = (row for b in batches for row in zip(b["file"].to_pylist(), b["piece"].to_pylist()))
        for _, own in itertools.groupby(pieces, lambda row: row[0]):
            name, lengths = f"{uuid.uuid4().hex}.warc.gz", []
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                for head, block in split_records(piece for _, piece in own):
                    lengths.append(out.write(gzip.compress(head + BLANK.encode() + block + BLANK.encode(), mtime=0)))
            offsets = [0, *itertools.accumulate(lengths)][:-1]
            yield pa.RecordBatch.from_pydict(
                {"archive": [f"{folder}/{name}"] * len(lengths), "offset": offsets, "length": lengths},
                pa.schema({"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}),
            )

    # A session of its own, where few of the pieces, which may be large, go to Python at a time.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", PIECES)
    text = session.read.option("lineSep", BLANK).text(path)
    pieces = text.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    pieces.mapInArrow(rewrite, "archive string, offset bigint, length bigint").write.parquet(index)
    return spark.read.schema("archive string, offset bigint, length bigint").parquet(index)


RECORD = pa.schema(
    {name: pa.string() for name in ("record_type", "record_id", "target_uri", "refers_to", "digest")}
    | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)


def parsed_record(member: bytes) -> tuple:
    """The fields of ``RECORD`` from one gzip member; a revisit has no payload of its own."""
    ((head, block),) = split_records(iter(gzip.decompress(member).split(BLANK.encode())))
    http, _, payload = block.partition(BLANK.encode())
    names = ("WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "WARC-Refers-To", "WARC-Payload-Digest")
    fields = [header_value(head, name) for name in names]
    size = header_value(http, "Content-Length")
    return *fields, size and int(size), None if fields[0] == "revisit" else payload


def read_records(index: DataFrame) -> DataFrame:
    """Records at the places of ``index`` (archive, offset, length), which may be any part of it."""

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RECORD.types)], RECORD.names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("archive", "offset", "length"))))
        for archive, own in itertools.groupby(places, lambda row: row[0]):
            files, path = file_system(archive)
            with files.open_input_file(path) as source:
                rows, held = [], 0
                for _, offset, length in own:
                    source.seek(offset)
                    rows.append(parsed_record(source.read(length)))
                    held += len(rows[-1][-1] or b"")
                    if held > BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    spread = index.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return spread.mapInArrow(
        read,
        "record_type string, record_id string, target_uri string, refers_to string, digest string, "
        "payload_bytes bigint, payload binary",
    )
