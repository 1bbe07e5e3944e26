"""Benchmark decontamination by a prefix-filtered join of documents with item windows.

An item counts as leaked where ``WINDOW`` consecutive words of it occur in a document; a
shorter item must occur whole. A document that holds a window holds all its words, so it
is enough to look each window up by one of them. Words are ordered by how often the
corpus uses them and a window is indexed by its rarest one, so few document positions
become candidates. A candidate must leave room for the window before and after it
(position and length bounds) and is then compared word by word.

The benchmark is read in blocks of at most ``BLOCK_BYTES`` of text, each shipped to the
executors by itself, so memory stays bounded for any number of items.

Defined cases: a null text has no words; items without words occur nowhere; an item_id
that repeats names all its texts; windows of items without an id still mark words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .common import materialise

WINDOW = 10
BLOCK_BYTES = 32 << 20

# Bytes of words: digits, letters with A-Z lower-cased, and all of non-ASCII; others part words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
    StructField("items", ArrayType(StringType())),
])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def item_windows(words: list[bytes]) -> Iterator[tuple[bytes, ...]]:
    """All runs of ``WINDOW`` words; the whole item where it is shorter."""
    for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
        yield tuple(words[i : i + WINDOW])


def find_windows(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans of the words inside indexed windows, and the ids of the items these
    belong to. ``index``: rarest word -> [(its offset, window, item ids)]."""
    spans, items = [], set()
    for at in [i for i, w in enumerate(words) if w in index]:
        for offset, window, ids in index[words[at]]:
            start = at - offset
            end = start + len(window)
            if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                spans.append((start, end))
                items |= ids
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged, items


def word_counts(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often the whole corpus uses each of the given words."""
    wanted = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(wanted.value.__contains__, words_of(text.as_py())))
        yield pa.record_batch([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _finder(docs: DataFrame, items: list[tuple[str | None, bytes]]):
    """A column function that finds the windows of one block of items."""
    owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        for window in item_windows(words_of(text)):
            owners[window] |= {item_id} - {None}
    used = word_counts(docs, {w for window in owners for w in window})
    index = defaultdict(list)
    for window, ids in owners.items():
        offset = min(range(len(window)), key=lambda i: (used.get(window[i], 0), window[i], i))
        if window[offset] in used:  # else the corpus lacks a word of it
            index[window[offset]].append((offset, window, ids))
    shared = docs.sparkSession.sparkContext.broadcast(dict(index))

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            spans, ids = find_windows(words, shared.value)
            rows.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(ids)})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string())),
        ]))

    return find


def add_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, the ``spans`` of words inside
    leaked windows and the leaked ``items``' ids."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / block_bytes))
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()
        found = _finder(docs, [(r["id"], r["text"]) for r in block])(F.col("text").cast("binary"))
        if i:
            docs = docs.withColumn("_more", found).withColumn(name, F.struct(
                F.col(name).n_words.alias("n_words"),
                F.concat(F.col(name).spans, F.col("_more").spans).alias("spans"),
                F.array_union(F.col(name)["items"], F.col("_more")["items"]).alias("items"),
            )).drop("_more")
        else:
            docs = docs.withColumn(name, found)
        if i < blocks - 1:
            docs = materialise(docs, "leaks")  # ends this block's stage, and with it the memory it takes
    return docs


def covered(spans: Column) -> Column:
    """How many words the union of spans holds."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda a, s: F.struct(
            (a.words + F.greatest(F.lit(0).cast("long"), s.end - F.greatest(s.start, a.upto))).alias("words"),
            F.greatest(a.upto, s.end).alias("upto"),
        ),
        lambda a: a.words,
    )


def contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside leaked
    windows), ``n_items`` (leaked items), ``items_sha256`` (digest of their ids, sorted as
    text and joined by commas) and ``contaminated``."""
    leaks = F.col("leaks")
    return (
        add_leaks(docs.select("doc_id", "text"), benchmark, block_bytes=block_bytes)
        .select(
            "doc_id", leaks.n_words.alias("n_words"), covered(leaks.spans).alias("n_hit"),
            F.size(leaks["items"]).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.array_sort(leaks["items"]), ","), 256).alias("items_sha256"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item."""
    return add_leaks(docs, benchmark, "_leaks", block_bytes).where(F.size(F.col("_leaks").spans) == 0).drop("_leaks")
