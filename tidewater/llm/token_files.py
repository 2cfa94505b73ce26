"""Files of token ids from which single documents can be read.

A file is a sequence of independent zstandard frames, each holding an equal
share of the ids as little-endian 32-bit numbers, so that any zstandard tool
can unpack it.  Behind them, in frames that such tools skip, follow the list of
documents with their lengths and the seek table: compressed size, size and
checksum of every frame.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.memory import BoundedMemory
from tidewater.operators import prefix

#: Bytes of ids in one frame.
FRAME_BYTES = 1 << 18
#: Bytes of ids after which a file ends with the current document.
FILE_BYTES = 1 << 26
_SKIPPED, _SEEK_TABLE, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Spark ends each row of a text file with this: the last byte of the seek table.
_LAST_BYTE = b"\x8f"
DOCUMENT_SCHEMA = "part int, file int, doc_id long, position long, n_tokens long, ids binary"


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    For tokenizers that never join characters over a space.  Words are looked
    up in a bounded memory; those not found there go to the library together.
    Where a tokenizer takes capitals and line ends for small letters and
    spaces, so does the search for distinct words.
    """

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(data)
        self.library.no_truncation()
        self.library.no_padding()
        self.known = BoundedMemory(lambda word: None)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.folds = self._ids("A\nZ") == self._ids("a z")

    def _ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _words(self, text: str) -> list[str]:
        if self.folds:
            folded = text.encode().lower().decode()
            # the string of a special token counts only as it is written
            if not any(token.lower() in folded for token in self.special):
                text = folded.replace("\n", " ")
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        texts = list(map(self._words, texts))
        ids = {word: self.known[word] for word in set(chain.from_iterable(texts))}
        new = [word for word, found in ids.items() if found is None]
        for word, coded in zip(new, self._encoded(new)):
            ids[word] = coded
            self.known.keep(word, coded)
        return [b"".join(map(ids.__getitem__, text)) for text in texts]

    def _encoded(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word; the library takes less time for a few words at once than for single ones."""
        groups = [words[at:at + 64] for at in range(0, len(words), 64)]
        for at in range(0, len(groups), 100):
            part = groups[at:at + 100]
            for group, coded in zip(part, self.library.encode_batch(list(map(" ".join, part)),
                                                                    add_special_tokens=False)):
                ids, first = np.array(coded.ids, dtype="<u4").tobytes(), [start for start, _ in coded.offsets]
                begin = 0
                for end in np.searchsorted(first, np.cumsum([len(word) + 1 for word in group])).tolist():
                    yield ids[4 * begin:4 * end]
                    begin = end


@lru_cache(maxsize=1)
def word_encoder(data: bytes) -> WordEncoder:
    """The encoder of a tokenizer file's content, kept between a worker's tasks."""
    return WordEncoder(data)


class TokenFile:
    """Collects the ids of documents and packs them into the content of one file."""

    def __init__(self, part: int, number: int):
        self.place = {"part": str(part), "file": str(number)}
        self.pending, self.size = bytearray(), 0
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int | None, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4))
        self.pending += ids
        self.size += len(ids)
        while len(self.pending) >= FRAME_BYTES:
            self._close_frame(FRAME_BYTES)

    def _close_frame(self, size: int) -> None:
        data = bytes(self.pending[:size])
        del self.pending[:size]
        self.frames.append(self.compressor.compress(data))
        self.sizes.append((len(self.frames[-1]), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def content(self) -> bytes:
        """The whole file; nothing can be added afterwards."""
        if self.pending:
            self._close_frame(len(self.pending))
        ids, lengths = zip(*self.documents) if self.documents else ((), ())
        table = pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema.with_metadata(self.place),
                               options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        listing = sink.getvalue().to_pybytes()
        self.frames.append(struct.pack("<II", _SKIPPED, len(listing)) + listing)
        self.sizes.append((len(self.frames[-1]), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        seek = b"".join(struct.pack("<III", *s) for s in self.sizes)
        # 0x80: the table holds checksums
        seek += struct.pack("<IBI", len(self.sizes), 0x80, _SEEK_END)
        return b"".join([*self.frames, struct.pack("<II", _SEEK_TABLE, len(seek)), seek])


class TokenFileReader:
    """Documents of one file; only the frames that a document lies in are unpacked."""

    def __init__(self, content: bytes):
        frames, flags, end = struct.unpack_from("<IBI", content, len(content) - 9) if len(content) > 8 else (0, 0, 0)
        if end != _SEEK_END or flags != 0x80:
            raise ValueError("this file has no seek table with checksums")
        sizes = np.frombuffer(content, "<u4", 3 * frames, len(content) - 9 - 12 * frames).reshape(-1, 3)
        self.content, self.checksums = content, sizes[:, 2]
        self.packed = np.r_[0, np.cumsum(sizes[:, 0], dtype=np.int64)]
        self.plain = np.r_[0, np.cumsum(sizes[:, 1], dtype=np.int64)]
        listing = pa.ipc.open_stream(content[self.packed[-2] + 8:self.packed[-1]])
        self.place = {k.decode(): int(v) for k, v in listing.schema.metadata.items()}
        table = listing.read_all()
        self.doc_ids, self.lengths = table["doc_id"].to_pylist(), table["n_tokens"].to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.unpacked: tuple[int, bytes] = (-1, b"")

    def frame(self, number: int) -> bytes:
        """The ids in one frame, checked against its checksum."""
        if self.unpacked[0] != number:
            data = zstandard.ZstdDecompressor().decompress(self.content[self.packed[number]:self.packed[number + 1]])
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checksums[number]:
                raise ValueError(f"frame {number} doesn't match its checksum")
            self.unpacked = (number, data)
        return self.unpacked[1]

    def ids(self, number: int) -> bytes:
        """Ids of the document with that number in the file."""
        start = int(self.starts[number]) * 4
        end, parts = start + int(self.lengths[number]) * 4, []
        at = int(np.searchsorted(self.plain, start, side="right")) - 1
        while start < end:
            first, last = int(self.plain[at]), int(self.plain[at + 1])
            parts.append(self.frame(at)[start - first:end - first])
            start, at = min(last, end), at + 1
        return b"".join(parts)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Writes the token ids of ``documents(doc_id, text)`` to files in the new folder ``path``.

    Documents stand in ascending order of their id, over all files too; null
    ids come first, and rows with equal ids in any order.  A null text is
    empty.  ``end_id``, if given, is put behind every document.  No special
    tokens are added, but their strings inside a text are encoded as these
    tokens.  A file ends with the document that takes it past
    :data:`FILE_BYTES`.  The tokenizer file is read once, on the driver.
    """
    with open(tokenizer_file, "rb") as file:
        data = file.read()
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(data), TaskContext.get().partitionId(), 0
        current = TokenFile(part, number)
        for batch in batches:
            # few texts at a time, as some are very long
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                ids = encoder.encode([t or "" for t in rows["text"].to_pylist()])
                for doc_id, coded in zip(rows["doc_id"].to_pylist(), ids):
                    current.add(doc_id, coded + end)
                    if current.size >= FILE_BYTES:
                        yield pa.RecordBatch.from_pydict({"content": [current.content()[:-1]]})
                        number += 1
                        current = TokenFile(part, number)
        if current.documents:
            yield pa.RecordBatch.from_pydict({"content": [current.content()[:-1]]})

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(files, "content binary").select(F.col("content").cast("string"))
     # one row is one file, written as it is; its last byte comes from the line end
     .write.option("encoding", "ISO-8859-1").option("lineSep", _LAST_BYTE.decode("latin-1"))
     .option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents stored by :func:`write_token_files` (see :data:`DOCUMENT_SCHEMA`).

    ``position`` counts the ids before the document in its file; ``part`` and
    ``file`` order the files.  ``ids`` are little-endian 32-bit numbers.  With
    ``doc_ids`` only these documents are returned, and only the frames that
    hold them are unpacked.
    """
    wanted = None if doc_ids is None else frozenset(doc_ids)
    names = [field.split()[0] for field in DOCUMENT_SCHEMA.split(", ")]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFileReader(content.as_py())
                rows, size = [], 0
                for number, doc_id in enumerate(file.doc_ids):
                    if wanted is not None and doc_id not in wanted:
                        continue
                    ids = file.ids(number)
                    rows.append((file.place["part"], file.place["file"], doc_id, int(file.starts[number]),
                                 int(file.lengths[number]), ids))
                    size += len(ids)
                    if size > 8_000_000:
                        yield _batch(rows, names, kinds)
                        rows, size = [], 0
                yield _batch(rows, names, kinds)

    stored = spark.read.format("binaryFile").load(path)
    return stored.select("content").mapInArrow(documents, DOCUMENT_SCHEMA)


def with_starts(documents: DataFrame) -> DataFrame:
    """Adds ``start``: the number of ids in all files before the document.

    ``documents`` are all those of a folder (see :func:`read_token_files`);
    they are read several times, so they should be stored.
    """
    place = F.shiftleft(F.col("part").cast("long"), 32) + F.col("file")
    files = documents.groupBy(place.alias("place")).agg(F.sum("n_tokens").alias("size"))
    before = prefix.running(files, [], ["place"], {"before": prefix.fold_sum("size")}, inclusive=False)
    return (documents.withColumn("place", place).join(before.drop("size"), "place")
            .withColumn("start", F.coalesce("before", F.lit(0)) + F.col("position")).drop("place", "before"))


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
