"""Token ids of documents as binary files for training, and their way back.

Documents are ordered by id across files, each ends with an end id, and the ids of a file are
one stream. The stream is cut into blocks of :data:`BLOCK_IDS` ids coded with Simple-8b, so a
reader can decode any block alone. Layout, all numbers little-endian:

* blocks: their words one after the other;
* block table: for each block the offset of its first word and its number of ids (2 x int64);
* document table: doc_id, 1 if the doc_id is known (else 0), number of ids (3 x int64);
* trailer: number of blocks, number of documents, ``b"S8BTOKEN"``.

A file is written whole by one task under a name of its own, and only files of tasks that
succeeded are in the returned list, so a retried task leaves nothing that a reader would see.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwash.llm import simple8b
from listwash.llm.files import create
from listwash.llm.token_cache import TokenCache
from listwash.session import new_location, stored

BLOCK_IDS = 1 << 16
MAGIC = b"S8BTOKEN"
#: Characters per call of the tokeniser.
CHUNK_CHARS = 2 << 20
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_encoders: dict[str, "TextEncoder"] = {}


class TextEncoder:
    """Token ids of whole texts as the vocabulary's own library gives them.

    Texts that hold the string of a special token, and all texts where the vocabulary isn't
    byte-level BPE with the usual split rule, go through the library whole. For others, the split rule starts a new piece at a word with the space before it and ends
    it with the word's letters, unless an apostrophe follows. Texts are cut there, and each
    distinct piece goes through the tokeniser once. Pieces of letters can't be split further, so
    they go straight to its merge rules, with bytes written as the characters that stand for them.
    """

    def __init__(self, tokenizer_file: str):
        import json
        import re

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        parts = json.loads(self.tokenizer.to_str())
        rule = parts["pre_tokenizer"] or {}
        usual = rule.get("type") == "ByteLevel" and rule.get("use_regex", True) and not rule.get("add_prefix_space", True)
        self.splits = usual and not parts["normalizer"] and parts["model"]["type"] == "BPE"
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or r"(?!)").search
        # Letters are found faster as a listed set, which holds those of the basic plane.
        letters = "".join(re.findall(r"[^\W\d_]", "".join(map(chr, range(1 << 16)))))
        self.split, self.split_any = (
            re.compile(rf" ?[{letter}]++(?!')| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+").findall for letter in (letters, r"^\W\d_")
        )
        self.beyond = re.compile("[\U00010000-\U0010ffff]").search
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.characters = [chr(b if b in plain else next(others)) for b in range(256)]
        self.cache = TokenCache()

    @classmethod
    def get(cls, tokenizer_file: str) -> TextEncoder:
        """One encoder per Python worker, which keeps its pieces from task to task."""
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = cls(tokenizer_file)
        return _encoders[tokenizer_file]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each text."""
        pieces: list[str] = []
        bounds = [0]
        for text in texts:
            if self.splits and not self.special(text):
                pieces += (self.split_any if self.beyond(text) else self.split)(text)
            elif text:
                pieces.append(text)
            bounds.append(len(pieces))

        places = self.cache.places(pieces, lambda new: self._tokenise([pieces[i] for i in new]))
        sums = np.concatenate([[0], np.cumsum(np.diff(self.cache.head)[places])])
        return self.cache.expand(places), np.diff(sums[np.array(bounds)])

    def _tokenise(self, pieces: list[str]) -> list[list[int]]:
        merge, characters = self.tokenizer.model.tokenize, self.characters
        letters = [self.splits and p[p[0] == " " :].isalpha() for p in pieces]
        others = iter(self.tokenizer.encode_batch_fast([p for p, plain in zip(pieces, letters) if not plain], add_special_tokens=False))
        return [
            [t.id for t in merge(p.replace(" ", characters[32]) if p.isascii() else "".join([characters[b] for b in p.encode()]))] if plain else next(others).ids
            for p, plain in zip(pieces, letters)
        ]


class _Writer:
    def __init__(self, folder: str):
        self.path = posixpath.join(folder, f"{uuid.uuid4().hex}.s8b")
        self.out = create(self.path)
        self.rest = np.zeros(0, np.int32)
        self.at, self.ids = 0, 0
        self.blocks: list[tuple[int, int]] = []
        self.docs: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        known = np.asarray(doc_ids.is_valid())
        self.docs.append(np.stack([np.asarray(doc_ids.fill_null(0)), known, sizes], axis=1).astype("<i8"))
        self.rest = np.concatenate([self.rest, ids])
        while len(self.rest) >= BLOCK_IDS:
            self._block(self.rest[:BLOCK_IDS])
            self.rest = self.rest[BLOCK_IDS:]

    def _block(self, ids: np.ndarray) -> None:
        words = simple8b.encode(ids)
        self.out.write(words.astype("<u8").tobytes())
        self.blocks.append((self.at, len(ids)))
        self.at += len(words)
        self.ids += len(ids)

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        docs = np.concatenate(self.docs)
        for table in (np.array(self.blocks, "<i8"), docs, np.array([len(self.blocks), len(docs)], "<i8")):
            self.out.write(table.tobytes())
        self.out.write(MAGIC)
        self.out.close()


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` (doc_id, text) in ascending doc_id order, NULL first; return the list of files.

    Rows: path, part (order of the file), n_ids. NULL and empty texts have the end id only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer, encoder = None, TextEncoder.get(tokenizer_file)
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            i = 0
            while i < len(texts):
                j, size = i, 0
                while j < len(texts) and (j == i or size + len(texts[j]) <= CHUNK_CHARS):
                    size += len(texts[j])
                    j += 1
                ids, sizes = encoder.encode(texts[i:j])
                writer = writer or _Writer(folder)
                writer.add(batch.column(0).slice(i, j - i), np.insert(ids, np.cumsum(sizes), end_id), sizes + 1)
                i = j
        if writer:
            writer.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"path": writer.path, "part": part, "n_ids": writer.ids}])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, "path string, part long, n_ids long"), "token_file_list")


def parse(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a token file, and its document table."""
    if content[-8:] != MAGIC:
        raise ValueError("not a token file")
    n_blocks, n_docs = np.frombuffer(content, "<i8", 2, len(content) - 24)
    tables = len(content) - 24 - 24 * int(n_docs)
    docs = np.frombuffer(content, "<i8", 3 * int(n_docs), tables).reshape(-1, 3)
    start = tables - 16 * int(n_blocks)
    blocks = np.frombuffer(content, "<i8", 2 * int(n_blocks), start).reshape(-1, 2)
    words = np.frombuffer(content, "<u8", start // 8)
    ends = np.append(blocks[1:, 0], len(words))
    out = np.empty(int(blocks[:, 1].sum()), "<u4")
    at = 0
    for (first, n), end in zip(blocks, ends):
        out[at : at + n] = simple8b.decode(words[first:end], int(n))
        at += n
    return out, docs


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, base in zip(batch.column(0), batch.column(1)):
                ids, docs = parse(content.as_buffer().to_pybytes())
                ends = np.cumsum(docs[:, 2])
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), docs[:, 2].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[:, 0], mask=docs[:, 1] == 0), pa.array(ends - docs[:, 2] + base.as_py()), pa.array(docs[:, 2]), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select(F.substring_index("path", "/", -1).alias("_name"), F.coalesce(before, F.lit(0)).alias("_base"))
    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.s8b").load(folder)
    found = content.select("content", F.substring_index("path", "/", -1).alias("_name")).join(starts, "_name")
    return found.select("content", "_base").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_table(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the token files of ``docs`` into a new shared folder and describe them as read back."""
    spark = docs.sparkSession
    folder = new_location(spark, "token_files")
    files = write_token_files(docs, tokenizer_file, folder)
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_token_files(spark, files, folder)
