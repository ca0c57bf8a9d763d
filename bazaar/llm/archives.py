"""Web archives (WARC 1.0): writing pages, and reading archives back in parallel.

Archives are plain text files that Spark writes to any store.  Equal payloads are stored once: the
page with the smallest id has the response record, and revisit records of the others refer to it.

Reading cuts the files into ranges.  A task can't know whether a record's first line in its range
starts a record or belongs to a payload, so it emits every candidate with the place where the
chain of records that starts there leaves the range.  Pointer jumping from each file's start then
tells which candidates the chain really enters, and only these are followed in a second pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.shared import saved
from bazaar.session import run_folder

MAGIC = b"WARC/1.0\r\n"
END = "\r\n\r\n"
# Payloads of fewer bytes are stored each time: a reference would take as much room.
LEAST_REVISIT = 100
# Bytes of a file that one task reads, and those beyond them that it reads at first for a header's end.
RANGE = 16 << 20
HEADER = 64 << 10
# Records a file holds at most, which bounds the length of a chain.
FILE_RECORDS = 100_000

# No file has a record whose length takes more digits.
_length = re.compile(rb"\r\nContent-Length: (\d{1,15})").fullmatch


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per page, with the html as UTF-8 payload, to new files under ``path``.

    Null html is an empty payload, and a null url is left out.  Ids are whole numbers.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    digest = F.sha2(payload.cast("binary"), 256)
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("html"), digest.alias("digest"))
    large = F.octet_length("html") >= LEAST_REVISIT
    # Only payloads that occur again go into the join, a short row for each.
    again = rows.where(large).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = saved(again.select("digest", "first"), "repeated-payloads")
    rows = rows.join(again, "digest", "left").withColumn("first", F.when(large, F.col("first")))
    revisit = F.col("first") < F.col("id")

    name = lambda column: F.concat(F.lit("<urn:page:"), column, F.lit(">"))
    field = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    # A url can't break out of its line.
    target = F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END)
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, "html"))
    kind = F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", name(F.col("id"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", target),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("Payload-Length", F.octet_length("html").cast("string")),
        F.when(revisit, field("WARC-Refers-To", name(F.col("first")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string")),
    )
    records = rows.select(F.concat(header, F.lit(END), block).alias("value"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _open(path: str):
    """The file system and path of a file that Spark has named."""
    return fs.FileSystem.from_uri(path if "://" in path else re.sub("^file:/+", "file:///", path))


def successors(data: bytes, starts: list[int]) -> Iterator[int | None]:
    """Where the record at each of ``starts`` ends; None if ``data`` has no whole header there.

    Starts come in order.  A header's last line has the length, so starts before the same header
    end share a successor.
    """
    stop, after = -1, None
    for start in starts:
        if stop < start:
            stop = data.find(END.encode(), start)
            if stop < 0:
                stop, after = len(data), None
            else:
                length = _length(data, max(data.rfind(b"\r\n", start, stop), start), stop)
                after = stop + 4 + int(length[1]) + 4 if length else None
        yield after


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        system, path = _open(row["path"])
        with system.open_input_file(path) as file:
            file.seek(row["start"])
            size = row["stop"] - row["start"]
            data = file.read(size + HEADER)
            starts, at = [], data.find(MAGIC)
            while 0 <= at < size:
                starts.append(at)
                at = data.find(MAGIC, at + 1)
            # A header may be of any length, but every record's end would also end it.
            while starts and data.find(END.encode(), starts[-1]) < 0 and (more := file.read(len(data))):
                data += more
        leaves: dict[int, int] = {}
        last = row["length"] - row["start"]  # text in a payload may claim any length
        # From the last start on, so that a successor inside the range has its own way out already.
        for at, after in reversed(list(zip(starts, successors(data, starts)))):
            if after is not None and after <= last and (after >= size or after in leaves):
                leaves[at] = leaves.get(after, after)
        columns = [[row["path"]] * len(leaves), [row["start"] + a for a in leaves], [row["start"] + a for a in leaves.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *[pa.array(c, pa.int64()) for c in columns[1:]]], ["path", "at", "next"])


def entries(jumps: DataFrame, longest: int) -> DataFrame:
    """The places (path, at) that each file's chain reaches, its end included, in at most ``longest`` jumps."""
    reached = saved(jumps.select("path").distinct().withColumn("at", F.lit(0).cast("long")), "reached")
    reach = 1
    while True:
        reached = saved(reached.union(reached.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at"))).distinct(), "reached")
        reach *= 2
        if reach > longest:
            return reached
        after = jumps.select("path", F.col("at").alias("next"), F.col("next").alias("later"))
        far = jumps.join(after, ["path", "next"], "left")
        jumps = saved(far.select("path", "at", F.coalesce("later", "next").alias("next")), "jumps")


RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _record(header: bytes, block: bytes) -> dict:
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    number = lambda key: int(fields[key][len("<urn:page:") : -1]) if key in fields else None
    out = {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": fields.get("WARC-Target-URI")}
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(fields["Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}
    payload = block.split(END.encode(), 1)[1]
    return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "payload": payload}


def _records(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, path = _open(row["path"])
            rows, held = [], 0
            with system.open_input_file(path) as file:
                at = row["at"]
                file.seek(at)
                data, base = file.read(RANGE), at
                while at < row["next"]:
                    (after,) = successors(data, [at - base])
                    while after is None or after > len(data):  # the record goes on beyond what was read
                        size = 2 * (len(data) - (at - base)) if after is None else after - (at - base)
                        file.seek(at)
                        data, base = file.read(max(RANGE, size)), at
                        (after,) = successors(data, [0])
                    header, block = data[at - base : after - 4].split(END.encode(), 1)
                    rows.append(_record(header, block))
                    if not with_payload:
                        rows[-1].pop("payload", None)
                    held += len(block)
                    at = base + after
                    if held > RANGE or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record under ``path``, as :func:`write_archives` writes them.

    Returns a row per record: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256),
    ``record_type`` (response or revisit), ``refers_to``, ``url`` and ``payload`` (null for
    revisits, or without ``with_payload``).  Digests and sizes of responses are those of the
    payload as read.  A first line of a record inside a payload isn't taken for one.  Executors
    read the files themselves, so pyarrow must know the store.  A file whose records don't lead to
    its end is an error.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE).cast("long"))).alias("start")
    ranges = files.select("path", "length", start).withColumn("stop", F.least("length", F.col("start") + RANGE))
    ranges = saved(ranges, "ranges")
    count, longest = ranges.agg(F.count("*"), F.max(F.ceil(F.col("length") / RANGE))).first()
    if not count:
        return spark.createDataFrame([], RECORD)
    tasks = min(count, 10_000)
    jumps = ranges.repartition(tasks, "path", "start").mapInArrow(_candidates, "path string, at long, next long")
    jumps = saved(jumps, "candidates")
    reached = entries(jumps, longest)
    ends = ranges.select("path", F.col("length").alias("at")).distinct()
    if broken := ends.join(reached, ["path", "at"], "left_anti").first():
        raise ValueError(f"the records of {broken.path} don't lead to its end")
    return entries_to_records(jumps, reached, tasks, with_payload)


def entries_to_records(jumps: DataFrame, entered: DataFrame, tasks: int, with_payload: bool) -> DataFrame:
    """Follow each entered chain through its range and return its records."""
    chains = jumps.join(entered.select("path", "at"), ["path", "at"])
    return chains.repartition(tasks, "path", "at").mapInArrow(_records(with_payload), RECORD)


def archive_pages(pages: DataFrame, with_payload: bool = False) -> DataFrame:
    """Write ``pages`` to new archives in the cluster's shared folder and read these back."""
    path = run_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path, with_payload)
