"""Files of token ids in which any token can be read without decoding others.

Ids are stored as directly addressable codes. Each id is cut into chunks, the
lowest bits first. Level 1 holds the first chunk of every id, level 2 the
second chunk of those ids that need one, and so on. A bitmap beside each level
marks the ids that continue, and a rank directory counts the marks up to every
512th entry, which gives an id's place on the next level. Chunk widths are
chosen for each segment so that it takes the fewest bits.

A file is a row of segments of SEGMENT ids each, the last one shorter, then a
footer: the segments' places in the file, how many there are and how many ids.
Segments begin with their levels' widths and lengths. All numbers are
little-endian. One task writes one file, and a Parquet table beside the files
says where each document lies.
"""

from __future__ import annotations

from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.batches import map_slices
from rentscope.llm.packing import text_encoder

SEGMENT = 1 << 20  # ids
RANKED = 512  # entries between two counts of a rank directory


def level_widths(ids: np.ndarray) -> list[int]:
    """Widths of the chunks, lowest first, that store these ids in the fewest bits."""
    longest = max(1, int(ids.max(initial=0)).bit_length())
    reaching = [len(ids), *(int(np.count_nonzero(ids >> bit)) for bit in range(1, longest))]
    cheapest = {longest: (0, [])}  # from a bit on: cost and widths
    for low in range(longest - 1, -1, -1):
        cheapest[low] = min(
            (reaching[low] * (high - low + (high < longest)) + cheapest[high][0], [high - low, *cheapest[high][1]])
            for high in range(low + 1, longest + 1)
        )
    return cheapest[0][1]


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits of each value, one after another."""
    each = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :width], bitorder="little").tobytes()


def encode_segment(ids: np.ndarray) -> bytes:
    """The levels of up to SEGMENT ids."""
    widths = level_widths(ids)
    header, body = [len(widths)], []
    for level, width in enumerate(widths):
        header += [width, len(ids)]
        body.append(pack_bits(ids, width))
        if level < len(widths) - 1:
            ids = ids >> width
            more = ids > 0
            marks = np.add.reduceat(more, np.arange(0, len(more), RANKED), dtype="<u4") if len(more) else np.zeros(0, "<u4")
            body += [np.packbits(more, bitorder="little").tobytes(), (np.cumsum(marks, dtype="<u4") - marks).tobytes()]
            ids = ids[more]
    return np.array(header, "<u4").tobytes() + b"".join(body)


class Level:
    """One level of a segment: where its chunks, bitmap and rank directory begin."""

    def __init__(self, width: int, entries: int, at: int):
        self.width, self.chunks = width, at
        self.bitmap = at + -(-width * entries // 8)
        self.ranks = self.bitmap + -(-entries // 8)
        self.end = self.ranks + 4 * -(-entries // RANKED)


class TokenFile:
    """Random access to the ids in one file; reads only the bytes that a request needs."""

    def __init__(self, source: pa.NativeFile):
        self.source, size = source, source.size()
        self.segments, self.tokens = np.frombuffer(source.read_at(16, size - 16), "<u8").tolist()
        self.places = np.frombuffer(source.read_at(8 * self.segments, size - 16 - 8 * self.segments), "<u8").tolist()
        self.levels = lru_cache(maxsize=64)(self.read_levels)

    def read_levels(self, segment: int) -> list[Level]:
        at = self.places[segment]
        count = int.from_bytes(self.source.read_at(4, at), "little")
        header = np.frombuffer(self.source.read_at(8 * count, at + 4), "<u4").tolist()
        levels, at = [], at + 4 + 8 * count
        for width, entries in zip(header[::2], header[1::2]):
            levels.append(Level(width, entries, at))
            at = levels[-1].end
        return levels

    def bits(self, at: int, start: int, stop: int) -> np.ndarray:
        """The bits from `start` to `stop` of the bit string that begins at byte `at`."""
        data = self.source.read_at(-(-stop // 8) - start // 8, at + start // 8)
        return np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[start % 8 :][: stop - start]

    def read_from(self, levels: list[Level], start: int, stop: int) -> np.ndarray:
        """Values of a level's entries from `start` to `stop`, with their bits on all later levels."""
        level, *later = levels
        each = self.bits(level.chunks, start * level.width, stop * level.width).reshape(-1, level.width)
        padded = np.zeros((stop - start, 4), np.uint8)
        found = np.packbits(each, axis=1, bitorder="little")
        padded[:, : found.shape[1]] = found
        values = padded.view("<u4").ravel()
        if later:
            more = self.bits(level.bitmap, start, stop).astype(bool)
            count = int(np.count_nonzero(more))
            if count:
                block = start // RANKED
                before = int.from_bytes(self.source.read_at(4, level.ranks + 4 * block), "little")
                before += int(np.count_nonzero(self.bits(level.bitmap, block * RANKED, start)))
                values[more] |= self.read_from(later, before, before + count) << np.uint32(level.width)
        return values

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from position `start` up to `stop`."""
        if not 0 <= start <= stop <= self.tokens:
            raise IndexError(f"{start}:{stop} of {self.tokens} ids")
        parts = []
        while start < stop:
            segment, first = divmod(start, SEGMENT)
            last = min(first + stop - start, SEGMENT)
            parts.append(self.read_from(self.levels(segment), first, last))
            start += last - first
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])


class TokenWriter:
    """Writes ids to a file segment by segment."""

    def __init__(self, sink: pa.NativeFile):
        self.sink, self.places, self.tokens, self.waiting = sink, [], 0, bytearray()

    def add(self, ids: bytes) -> None:
        """Append packed 32-bit ids."""
        self.waiting += ids
        self.tokens += len(ids) // 4
        while len(self.waiting) >= 4 * SEGMENT:
            self.flush()

    def flush(self) -> None:
        self.places.append(self.sink.tell())
        self.sink.write(encode_segment(np.frombuffer(bytes(self.waiting[: 4 * SEGMENT]), "<u4")))
        del self.waiting[: 4 * SEGMENT]

    def close(self) -> None:
        if self.waiting:
            self.flush()
        self.sink.write(np.array([*self.places, len(self.places), self.tokens], "<u8").tobytes())
        self.sink.close()


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path on it."""
    parts = urlparse(folder)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(folder)


def write_tokens(documents: DataFrame, key: str, text: str, tokenizer: str, folder: str, end: int) -> None:
    """Write every document's token ids, in ascending order of `key`, to a new folder.

    A document is its ids under the `tokenizers` definition at path
    `tokenizer`, then the id `end`; a null or empty text is that id alone.
    Null keys come first; rows with the same key are ordered by a hash of
    their texts, so copies of a key don't have to share a file. Other columns
    are left out. `folder` must be on storage that all machines share. A task
    names its file when it is complete, so a repeated attempt replaces it whole.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    names, kind = [key, "part", "first", "n_tokens"], documents.schema[key].dataType.simpleString()

    def run(batches):
        encoder, task = text_encoder(definition.value, end), TaskContext.get()
        system, path = locate(f"{folder}/tokens")
        system.create_dir(path)
        part = task.partitionId()
        unfinished = f"{path}/.{part:06}-{task.taskAttemptId()}"
        with system.open_output_stream(unfinished) as sink:
            writer = TokenWriter(sink)
            for batch in batches:
                first = [writer.tokens]
                for value in batch.column(1):
                    writer.add(encoder.encode(value.as_py() or ""))
                    first.append(writer.tokens)
                columns = [np.full(batch.num_rows, part), np.array(first[:-1]), np.diff(first)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names)
            writer.close()
        system.move(unfinished, f"{path}/{part:06}")

    order = [F.asc_nulls_first(key), F.xxhash64(text)]
    ordered = documents.select(key, text).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, f"`{key}` {kind}, part long, first long, n_tokens long").write.parquet(f"{folder}/documents")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in a folder of token files: its key, `start`, `n_tokens` and packed `ids`.

    `start` counts the ids of all documents before it. `ids` are little-endian
    unsigned 32-bit integers.
    """
    places = spark.read.parquet(f"{folder}/documents")
    key = places.columns[0]
    # One row per file: small enough for one task and for every machine.
    files = places.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    placed = places.join(F.broadcast(offsets), "part").select(
        key, (F.col("before") + F.col("first")).alias("start"), "n_tokens", "part", "first"
    )

    def start():
        system, path = locate(f"{folder}/tokens")
        opened = lru_cache(maxsize=4)(lambda part: TokenFile(system.open_input_file(f"{path}/{part:06}")))

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens, parts, firsts = (batch.column(at).to_pylist() for at in (2, 3, 4))
            ids = [opened(part).read(first, first + n).tobytes() for n, part, first in zip(tokens, parts, firsts)]
            return pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], [key, "start", "n_tokens", "ids"])

        return step

    kind = places.schema[key].dataType.simpleString()
    return map_slices(placed, start, f"`{key}` {kind}, start long, n_tokens long, ids binary")
