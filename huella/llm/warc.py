"""Writing pages to WARC archives in shards, and reading them back.

Pages are range-sorted by id, and each sorted part is written by one task as a
run of files that start anew at a given compressed size. A file is written under
a temporary name and renamed when it is complete; the manifest, stored last,
names the files that make up the archive. Headers and digests come from the
pages alone, so a task that runs again writes the same records.

Every row is a record. Those that share a page id, or have none, are told apart
by a number within the id, which the order of their content decides.

Pages with equal content are stored once: the one with the largest id is a
response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huella.llm.tables import map_tasks, stored

#: Compressed size, in bytes, at which a new file is begun.
FILE_BYTES = 64 << 20
_MANIFEST = "file string, records long, bytes long, first_page long, last_page long"
#: Parts in which the records of one page id are numbered.
_PARTS = 1024
_DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, number: int) -> str:
    """The URN of a page's record; the first of a page (number 0) goes without number."""
    name = "none" if page_id is None else page_id
    return f"<urn:page:{name}:{number}>" if number else f"<urn:page:{name}>"


def _page_and_number(urn: str | None) -> tuple[int | None, int | None]:
    """What :func:`record_id` made a URN from."""
    if urn is None:
        return None, None
    name, _, number = urn[10:-1].partition(":")
    return None if name == "none" else int(name), int(number or 0)


def record(own_id: str, url: str | None, payload: bytes, response_id: str | None) -> bytes:
    """One WARC record: a revisit of ``response_id``, or a response if that is null."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http += b"Content-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if response_id is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": own_id,
        "WARC-Date": _DATE,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if response_id is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": response_id}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    folder = re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


class _Roll:
    """Writes one task's records to files of bounded size."""

    def __init__(self, folder: str, file_bytes: int):
        self.system, self.folder = _open_folder(folder)
        self.file_bytes, self.out = file_bytes, None

    def add(self, page_id: int | None, number: int, data: bytes) -> Iterator[tuple]:
        if self.out is None:
            page = "none" if page_id is None else f"{page_id:020d}"
            self.name = f"pages-{page}{f'-{number}' if number else ''}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.system.open_output_stream(self.temporary, compression=None)
            self.first, self.records, self.bytes = page_id, 0, 0
        member = zlib.compressobj(3, zlib.DEFLATED, 31)
        packed = member.compress(data) + member.flush()
        self.out.write(packed)
        self.last, self.records, self.bytes = page_id, self.records + 1, self.bytes + len(packed)
        if self.bytes >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.system.move(self.temporary, f"{self.folder}/{self.name}")
            self.out = None
            yield self.name, self.records, self.bytes, self.first, self.last


def _numbered(contents: DataFrame) -> DataFrame:
    """``contents`` (``page_id, url, digest, copies``) with the ``number`` of the first
    copy among all records of its page id. Ids with many records are numbered in parts."""
    contents = contents.withColumn("part", F.pmod(F.xxhash64("digest", "url"), F.lit(_PARTS)))
    before = (Window.partitionBy("page_id", "part").orderBy("digest", "url")
              .rowsBetween(Window.unboundedPreceding, -1))
    parts = contents.groupBy("page_id", "part").agg(F.sum("copies").alias("records")).select(
        F.col("page_id").alias("of_page"), F.col("part").alias("of_part"),
        F.coalesce(F.sum("records").over(Window.partitionBy("page_id").orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return contents.withColumn("number", F.coalesce(F.sum("copies").over(before), F.lit(0))).join(
        parts, F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("part") == F.col("of_part"))
    ).select("page_id", "url", "digest", "copies", (F.col("number") + F.col("earlier")).alias("number"))


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id",
                  url_column: str = "url", html_column: str = "html",
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every row of ``pages`` to WARC files in ``folder``, a new folder that all
    executors reach, and return the manifest, which is also stored there.

    Null html is an empty payload and a null url ``about:blank``. Rows that repeat an
    id, or have none, are records of their own.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload")).withColumn(
        "digest", F.unhex(F.sha1("payload")))
    contents = stored(_numbered(stored(rows.groupBy("page_id", "url", "digest").agg(
        F.count("*").alias("copies")), "contents")), "numbered-contents")
    responses = stored(contents.groupBy("digest").agg(
        F.max(F.struct("page_id", "number")).alias("response"), F.sum("copies").alias("records"))
        .filter("records > 1").drop("records"), "responses")
    # What is not said here is the only record of its page and content.
    notes = contents.join(responses, "digest", "left").filter(
        "response is not null or number > 0").select(
        "page_id", "url", F.lit(None).cast("binary").alias("payload"), "digest", "copies", "number",
        F.coalesce("response", F.struct("page_id", "number")).alias("response"))
    # A content's note sorts right before its rows, so payloads move once.
    key = ["page_id", "url", "digest"]
    merged = (rows.withColumns({"copies": F.lit(None).cast("long"), "number": F.lit(None).cast("long"),
                                "response": F.lit(None).cast(notes.schema["response"].dataType)})
              .unionByName(notes).repartitionByRange(*key)
              .sortWithinPartitions(*key, F.col("copies").desc_nulls_last())
              .select("page_id", "url", "payload", "copies", "number",
                      F.col("response.page_id").alias("response_page"),
                      F.col("response.number").alias("response_number")))
    system, path = _open_folder(folder)
    system.create_dir(path, recursive=True)

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        roll, left = _Roll(folder, file_bytes), 0
        for page_id, url, payload, copies, first, response_page, response_number in rows:
            if copies is not None:
                left, number = copies, first
                response = record_id(response_page, response_number)
                continue
            if not left:
                left, number, response = 1, 0, record_id(page_id, 0)
            own = record_id(page_id, number)
            yield from roll.add(page_id, number, record(
                own, url, payload, None if own == response else response))
            left, number = left - 1, number + 1
        yield from roll.close()

    manifest = f"{folder.rstrip('/')}/manifest"
    map_tasks(merged, write, _MANIFEST).write.parquet(manifest)
    return spark.read.schema(_MANIFEST).parquet(manifest)


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each gzip member of a WARC file."""
    waiting = b""
    while waiting or (waiting := stream.read(1 << 20)):
        member, data = zlib.decompressobj(31), []
        while not member.eof:
            if not waiting and not (waiting := stream.read(1 << 20)):
                raise EOFError("a WARC file ends within a record")
            data.append(member.decompress(waiting))
            waiting = member.unused_data
        head, _, rest = b"".join(data).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


def read_archive(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the manifest's files: ``page_id, number, url, record_type,
    payload_bytes, payload_digest, refers_to, refers_to_number`` and, if asked for,
    ``payload``. The numbers tell records of the same page id apart.

    ``payload_bytes`` is what the record's HTTP header states, also for revisits. A
    response whose payload does not match its digest is an error.
    """
    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        system, path = _open_folder(folder)
        for (name,) in rows:
            with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for fields, block in _records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"][5:]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"{name}: {fields['WARC-Record-ID']} is damaged")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    row = (*_page_and_number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                           kind, length, digest, *_page_and_number(fields.get("WARC-Refers-To")))
                    yield (*row, payload) if with_payload else row

    # With a stated number, adaptive execution does not merge the short lists of names.
    context = manifest.sparkSession.sparkContext
    files = manifest.select("file").repartition(max(
        context.defaultParallelism, int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "file")
    return map_tasks(files, read, "page_id long, number long, url string, record_type string, "
                     "payload_bytes long, payload_digest string, refers_to long, refers_to_number long"
                     + ", payload binary" * with_payload)
