"""Token ids as fixed-size records in training order.

The ids of all documents, each closed by an end token, are packed back to back into
sequences of equal length, so a sequence may hold several documents or part of one. Each
sequence gets a global slot from a keyed Feistel permutation of the sequence numbers:
a bijection that looks random, needs no sort by random keys and no stored order, and can be
computed for any single sequence. Slots outside the range are permuted again until they
fall inside (cycle-walking). Ranges of slots form shards; inside, record i starts at byte
i * stride, so a reader streams a shard in order and resumes at any slot by seeking.

Defined cases: a null or empty text gives only its end token. Each task fills its last
sequence up with end tokens; ``n_tokens`` says how many ids are real. An id above 65,535
does not fit a record and is an error.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import checkpoint_dir
from .bpe import Tokenizer
from .common import numbered

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 1 << 16
END_TOKEN = 50_256
KEY = 20_240_607
ROUNDS = 6


def feistel_slots(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots, in range(n), of sequence numbers in range(n): a bijection set by ``key``."""
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for i in range(ROUNDS):
            with np.errstate(over="ignore"):
                mixed = (right + np.uint64((key + i * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
                mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) & mask)
        return left << half | right

    slots = permute(numbers.astype(np.uint64))
    while (outside := slots >= np.uint64(n)).any():
        slots[outside] = permute(slots[outside])
    return slots.astype(np.int64)


def as_record_ids(ids: bytes) -> np.ndarray:
    """Four-byte ids as the two-byte ids of records."""
    wide = np.frombuffer(ids, "<u4")
    if len(wide) and wide.max() > 0xFFFF:
        raise ValueError(f"token id {wide.max()} does not fit the two bytes that a record has for it")
    return wide.astype("<u2")


def _pack(tokenizer: Tokenizer, length: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sequences of ``length`` ids from the texts of a task, with the documents that each holds."""
    encoder = tokenizer.encoder
    close = np.array([end], "<u2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        left, docs = np.empty(0, "<u2"), []  # ids that fill no sequence yet, and their documents with where each ends
        for batch in itertools.chain(batches, [None]):
            parts, at = [left], len(left)
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)) if batch else ():
                parts += [as_record_ids(encode(text or "")), close]
                at += len(parts[-2]) + 1
                docs.append((doc, at))
            ids = np.concatenate(parts)
            n = len(ids) // length if batch else -(-len(ids) // length)
            full, left = ids[: n * length], ids[n * length :]
            sizes = np.minimum(length, len(full) - np.arange(n) * length)
            records = np.concatenate([full, np.full(n * length - len(full), end, "<u2")]).reshape(n, length)
            held, first = [], 0
            for i in range(1, n + 1):
                last = first
                while docs[last][1] < min(i * length, len(full)):
                    last += 1
                held.append([d for d, _ in docs[first : last + 1]])
                first = last + (docs[last][1] == i * length)
            docs = [(d, e - n * length) for d, e in docs[first:]]
            yield pa.record_batch([pa.array(held, pa.list_(pa.int64())), pa.array(sizes, pa.int32()), pa.array([r.tobytes() for r in records], pa.binary())], ["doc_ids", "n_tokens", "ids"])

    return run


def placed_sequences(
    docs: DataFrame, tokenizer: Tokenizer, key: int = KEY, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """Every sequence with its place in training order: ``slot``, ``shard``, ``byte_offset`` in the
    shard, ``doc_ids`` (documents with tokens in it, in order), ``n_tokens``, ``ids`` (``length``
    little-endian uint16)."""
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(tokenizer, length, END_TOKEN), "doc_ids array<long>, n_tokens int, ids binary")
    sequences = numbered(packed, "number", "sequences")
    n = sequences.count()

    @F.arrow_udf(LongType())
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(feistel_slots(numbers.to_numpy(zero_copy_only=False), n, key))

    return sequences.withColumn("slot", slot("number")).select(
        "slot", F.expr(f"slot div {shard_sequences}").alias("shard"),
        (F.col("slot") % shard_sequences * (2 * length + 1)).alias("byte_offset"), "doc_ids", "n_tokens", "ids",
    )


def training_order(
    docs: DataFrame, tokenizer: Tokenizer, key: int = KEY, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """``placed_sequences``, range-partitioned and sorted by slot."""
    placed = placed_sequences(docs, tokenizer, key, length, shard_sequences)
    return placed.repartitionByRange("slot").sortWithinPartitions("slot")


def stored_sequences(
    docs: DataFrame, tokenizer: Tokenizer, key: int = KEY, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """Write all shards under the session's shared checkpoint folder. Return each record's ``slot``,
    ``doc_ids`` and ``n_tokens``, and the ``file`` that holds its ids at ``byte_offset``."""
    placed = placed_sequences(docs, tokenizer, key, length, shard_sequences)
    path = f"{checkpoint_dir(docs.sparkSession)}/token-shards-{uuid.uuid4().hex}"
    write_shards(placed, path)
    files = docs.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).cast("long").alias("shard"), F.col("path").alias("file")
    )
    return placed.drop("ids").join(F.broadcast(files), "shard", "left").repartitionByRange("slot").sortWithinPartitions("slot")


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write each shard as one binary file in ``path/shard=N``: per slot its ids and a
    newline byte, so a record takes twice the sequence length plus one bytes.

    Spark's text writer puts the bytes out as they are and commits only whole files, so a
    lost executor leaves no partial shard behind.
    """
    (
        ordered.select("shard", "slot", F.col("ids").cast("string").alias("value"))
        .repartition("shard").sortWithinPartitions("shard", "slot").select("shard", "value")
        .write.option("maxRecordsPerFile", 0).partitionBy("shard").text(path)
    )


def read_records(data: bytes, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The ids in a piece of a shard file that starts and ends at records, one row each."""
    return np.frombuffer(data, [("ids", "<u2", (length,)), ("end", "u1")])["ids"]
