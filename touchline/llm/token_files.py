"""Token files: a tokenised corpus in document order, with document boundaries in Elias-Fano form.

:func:`write` sorts documents by key, tokenises them and writes two Parquet tables, so that
Spark's commit protocol keeps files of lost tasks out and any store will do:

``blocks``  runs of whole documents: ``shard`` and ``block`` (their order), ``before`` (ids of
            the shard before the block), ``keys``, ``ids`` (one little-endian array, of 16-bit
            numbers where the vocabulary allows it) and the boundaries within that array
``shards``  ``shard``, ``base`` (ids of all shards before it) and ``width`` (bytes of an id)

Boundaries never fall, so they need about two bits each beside their low bits, instead of
a table of 64-bit offsets, and :class:`Boundaries` still finds any of them directly.

Defined results: a null text counts as empty and still has its end id; null keys come
first; rows with equal keys are all kept, in an order that their texts decide.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.packing import END, Encoder
from touchline.llm.wordcache import blocks as text_blocks

#: A block ends with the document that fills it to this many ids.
BLOCK = 1 << 18
#: The select structure knows the place of every such set bit.
SAMPLE = 256


@dataclass(frozen=True)
class Boundaries:
    """A sequence of numbers that never falls, in Elias-Fano form.

    ``low`` holds the ``low_bits`` lowest bits of each number. In ``high``, the set bit of
    rank i lies at i plus the number's other bits; ``samples`` are places of set bits.
    """

    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, numbers: np.ndarray) -> Boundaries:
        low_bits = max(0, (int(numbers[-1]) // len(numbers)).bit_length() - 1)
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        places = (numbers >> low_bits) + np.arange(len(numbers))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        packed = (np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() for bits in (low, high))
        return cls(low_bits, *packed, places[::SAMPLE].astype("<u4").tobytes())

    def __getitem__(self, wanted: slice) -> np.ndarray:
        """The numbers of ranks ``wanted.start`` to ``wanted.stop - 1``, reading only the bits around them."""
        first, last = wanted.start, wanted.stop
        samples = np.frombuffer(self.samples, "<u4")
        start, end = int(samples[first // SAMPLE]), samples[-(-last // SAMPLE) :][:1]
        bits = _bits(self.high, start, int(end[0]) if len(end) else 8 * len(self.high))
        skipped = first % SAMPLE
        places = start + np.flatnonzero(bits)[skipped : skipped + last - first]
        low = _bits(self.low, first * self.low_bits, last * self.low_bits).reshape(last - first, self.low_bits)
        return ((places - np.arange(first, last)) << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits))


def _bits(packed: bytes, start: int, end: int) -> np.ndarray:
    held = np.frombuffer(packed, np.uint8)[start // 8 : -(-end // 8)]
    return np.unpackbits(held, bitorder="little")[start % 8 :][: end - start]


def write(docs: DataFrame, tokenizer: str, folder: str, text: str = "text", key: str = "doc_id") -> None:
    """Tokenise ``docs`` by a tokenizer definition and write them to ``folder``, ordered by ``key``."""
    spark = docs.sparkSession
    width = 2 if max(json.loads(tokenizer)["model"]["vocab"].values()) < 1 << 16 else 4
    shared = spark.sparkContext.broadcast({"definition": tokenizer})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value  # it stays with the worker process, and so do the words of earlier tasks
        if "encoder" not in held:
            held["encoder"] = Encoder(held["definition"])
        shard, before = TaskContext.get().partitionId(), 0
        for block, (keys, kind, ids) in enumerate(_blocks(batches, held["encoder"])):
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            row = {
                "shard": shard,
                "block": block,
                "before": before,
                "keys": keys,
                "ids": np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes(),
                **vars(Boundaries.of(ends)),
            }
            before += int(ends[-1])
            yield pa.RecordBatch.from_pylist([row], _schema(kind))

    order = [F.col("key"), F.xxhash64("text")]
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = chosen.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema[key].dataType.simpleString()
    written = f"shard int, block int, before long, keys array<{kind}>, ids binary, {_BOUNDARIES}"
    ordered.mapInArrow(encode, written).write.parquet(f"{folder}/blocks")
    # One row for each task that wrote, so the running total needs no second shuffle.
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("shard").agg(F.sum(F.length("ids") / width).cast("long").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")
    sizes.select("shard", base, F.lit(width).alias("width")).write.parquet(f"{folder}/shards")


_BOUNDARIES = "low_bits int, low binary, high binary, samples binary"


def _schema(key: pa.DataType) -> pa.Schema:
    numbers = [("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64())]
    packed = [("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())]
    return pa.schema([*numbers, ("keys", pa.list_(key)), *packed])


def _blocks(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[tuple[list, pa.DataType, list[bytes]]]:
    """Keys, their type and the ids of as many documents as fill a block."""
    end = np.array([END], "<u4").tobytes()
    keys, ids, size, kind = [], [], 0, None
    for batch in batches:
        names, kind, at = batch.column("key").to_pylist(), batch.column("key").type, 0
        for texts in text_blocks(text.as_py() for text in batch.column("text")):
            for name, found in zip(names[at : at + len(texts)], encoder(texts), strict=True):
                keys.append(name)
                ids.append(found + end)
                size += len(found) // 4 + 1
                if size >= BLOCK:
                    yield keys, kind, ids
                    keys, ids, size = [], [], 0
            at += len(texts)
    if keys:
        yield keys, kind, ids


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: key, start (ids of all documents before it), length and ids (little-endian 32-bit)."""
    # It has a row for each task that wrote the files.
    shards = F.broadcast(spark.read.parquet(f"{folder}/shards"))
    blocks = spark.read.parquet(f"{folder}/blocks").join(shards, "shard")
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                keys = row["keys"].values
                bounds = Boundaries(row["low_bits"].as_py(), *(row[x].as_py() for x in ("low", "high", "samples")))
                ends = bounds[0 : len(keys) + 1]
                wide = np.frombuffer(row["ids"].as_buffer(), f"<u{row['width'].as_py()}").astype("<u4")
                ids = pa.Array.from_buffers(
                    pa.binary(), len(keys), [None, pa.py_buffer((4 * ends).astype("<i4")), pa.py_buffer(wide)]
                )
                starts = pa.array(row["base"].as_py() + row["before"].as_py() + ends[:-1])
                yield pa.RecordBatch.from_arrays([keys, starts, pa.array(np.diff(ends)), ids], ["key", "start", "length", "ids"])

    return blocks.mapInArrow(decode, f"key {kind}, start long, length long, ids binary")
