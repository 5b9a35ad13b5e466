"""Web pages as WARC archives, and safe reading of archives of any size.

An archive has no index: a record begins where the one before it ends, so one reader would
have to follow the whole chain. Here a file is cut into blocks that tasks scan for the mark
that opens a record, after a blank line. Pages can hold that mark too (a page about archives,
or one that means harm), so each finding is a candidate only, with the place where its header
says that it ends. Pointer jumping over these successors, from the start of the file, keeps the
candidates that the chain reaches; marks inside payloads are never reached. A chain that
doesn't lead to the end of its file is an error: no record is lost in silence.

Uncompressed archives of versions 1.0 and 1.1 are read, with headers and URLs of any length.

Equal payloads are stored once: the smallest page_id is a ``response``, the others are
``revisit`` records that name it. NULL html is an empty payload. A NULL url leaves out the
target; a NULL page_id comes after all others. Repeated rows have a record each.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.llm.files import create, open_file
from listwash.session import stored

MARK = b"WARC/1.1\r\n"
MARKS = (MARK, b"WARC/1.0\r\n")
BLANK = b"\r\n\r\n"
#: A new archive is begun when one has this size.
ARCHIVE_BYTES = 256 << 20
BLOCK_BYTES = 16 << 20
#: What is read beyond a block for the header of its last record; more, if that doesn't hold its end.
HEADER_BYTES = 64 << 10
URN = "urn:page:"
RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record. Its HTTP header states the payload's length, which a revisit doesn't hold."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{URN}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{URN}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return MARK + header + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write a record for each page (page_id, url, html); return the archives (path, n_bytes).

    Payloads under ``least_revisit`` bytes are always stored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("_digest", F.sha1("payload"))
    shared = (
        pages.filter(F.octet_length("payload") >= least_revisit).groupBy("_digest")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    )
    shared = stored(shared.select("_digest", "_first"), "shared_payloads")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, done = None, "", []
        for batch in batches:
            for page_id, url, body, first in zip(*(batch.column(k) for k in range(4))):
                if out is None:
                    out = create(path := posixpath.join(folder, f"{uuid.uuid4().hex}.warc"))
                own, first = page_id.as_py(), first.as_py()
                out.write(record(own, url.as_py(), body.as_py(), None if first == own else first))
                if out.tell() >= ARCHIVE_BYTES:
                    done.append((path, out.tell()))
                    out = out.close()
        if out:
            done.append((path, out.tell()))
            out.close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "n_bytes"])

    joined = pages.join(shared, "_digest", "left").select("page_id", "url", "payload", "_first")
    return stored(joined.mapInArrow(run, "path string, n_bytes long"), "archives")


def header_fields(raw: bytes) -> tuple[dict[str, str], int]:
    """Lower-case fields of the record header at the start of ``raw``, and its length."""
    end = raw.index(BLANK)
    pairs = (line.split(":", 1) for line in raw[len(MARK) : end].decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}, end + len(BLANK)


def block_candidates(file: pa.NativeFile, start: int) -> list[tuple[int, int]]:
    """(at, next) for the marks of one block.

    Headers end at the first blank line and candidates follow one, so no byte is in two headers.
    """
    size = BLOCK_BYTES + HEADER_BYTES
    # A file begins as if after a blank line; so place p of ``raw`` has its mark at start + p.
    raw = file.read_at(size + len(BLANK), start - len(BLANK)) if start else BLANK + file.read_at(size, 0)
    found, p = [], raw.find(BLANK + b"WARC/1.")
    while 0 <= p < BLOCK_BYTES:
        head = p + len(BLANK)
        while (end := raw.find(BLANK, head)) < 0 and (more := file.read_at(len(raw), start - len(BLANK) + len(raw))):
            raw += more
        if end < 0:
            break
        if raw.startswith(MARKS, head):
            fields, length = header_fields(raw[head : end + len(BLANK)])
            if re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
                found.append((start + p, start + p + length + int(fields["content-length"]) + len(BLANK)))
        p = raw.find(BLANK + b"WARC/1.", end)
    return found


def candidates(archives: DataFrame) -> DataFrame:
    """(path, at, next) for every record mark, wherever it stands; ``next`` is where such a record would end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(path) as file:
                    found = block_candidates(file, start)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array([path] * len(found)), *(pa.array(c) for c in zip(*found))], ["path", "at", "next"])

    blocks = archives.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(BLOCK_BYTES))).alias("start"))
    return spread(blocks, "start").mapInArrow(run, "path string, at long, next long")


def spread(places: DataFrame, at: str) -> DataFrame:
    """Places in files, dealt by block to as many tasks as the session shuffles to.

    The number is stated because Spark would else join these few bytes in one task, which then
    reads all files.
    """
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "path", F.floor(F.col(at) / BLOCK_BYTES)).sortWithinPartitions("path", at)


def reachable(at: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Which candidates the chain from offset 0 reaches, by pointer jumping; ``at`` ascends."""
    n = len(at)
    place = np.searchsorted(at, successor)
    known = place < n
    known[known] = at[place[known]] == successor[known]
    jump = np.append(np.where(known, place, n), n)  # n: the end of the chain
    reached = np.append(at == 0, False)
    while True:
        further = reached.copy()
        further[jump[reached]] = True
        if (jump == n).all() or (further == reached).all():
            return further[:n]
        reached, jump = further, jump[jump]


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    """Records of one file; its last row stands for the end of the file, which they must reach."""
    rows = rows.sort_values("at")
    reached = reachable(rows["at"].to_numpy(), rows["next"].to_numpy())
    if not reached[-1]:
        last = rows[reached]["at"].max() if reached.any() else 0
        raise ValueError(f"broken archive {rows['path'].iloc[0]}: no record follows the one at {last}")
    return rows[reached][:-1]


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives (path, n_bytes).

    A payload that doesn't have the SHA-1 digest of its header is an error; where the header has
    none, it is computed. Revisits hold no payload; ``payload_bytes`` is then what they state, or NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for path, at, end in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if path != name:
                    name, file = path, open_file(path)
                raw = file.read_at(end - at, at)
                rows.append(_parsed(raw, f"{at} of {path}"))
                held += len(raw)
                if held > BLOCK_BYTES:
                    yield _records(rows)
                    rows, held = [], 0
            if rows:
                yield _records(rows)

    ends = archives.select("path", F.col("n_bytes").alias("at"), F.lit(-1).cast("long").alias("next"))
    chained = candidates(archives).unionByName(ends).groupBy("path").applyInPandas(_chain, "path string, at long, next long")
    return spread(chained, "at").mapInArrow(run, RECORDS)


def _parsed(raw: bytes, place: str) -> tuple:
    fields, size = header_fields(raw)
    http, payload = b"", raw[size : -len(BLANK)]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(BLANK)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    kind, length = fields.get("warc-type"), len(payload)
    if kind == "revisit":
        stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        payload, length = None, int(stated[1]) if stated else None
    elif digest is None:
        digest = payload_digest(payload)
    elif ":" not in digest and payload_digest(payload) != digest:
        raise ValueError(f"damaged record at {place}")
    return fields.get("warc-record-id"), kind, fields.get("warc-refers-to"), fields.get("warc-target-uri"), digest, length, payload


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [f.split()[0] for f in RECORDS.split(", ")])
