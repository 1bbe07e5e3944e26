"""Exact removal of passages that occur more than once in a corpus.

A window is ``WINDOW_WORDS`` consecutive words of one document. Every word inside a window
whose word sequence also starts anywhere else is removed, all occurrences alike.

Comparing all windows would move every word of the corpus thirty-five times. Instead each
window is keyed by its minimiser, the run of ``KEY_WORDS`` words in it with the smallest
hash. Neighbouring windows mostly share one, so they travel to its bucket as one packed
string, and equal windows always meet in a bucket, where sorting them shows the repeats.
Minimisers are counted first: text whose minimiser occurs once can't hold a repeat and
never travels.

A minimiser found more than ``CROWD`` times, as in a notice that half of all sites carry,
would fill one bucket. Its windows travel one by one, keyed by all of their words. Equal
strings in one batch travel once, so no bucket grows with the number of copies.

Defined cases: words are parted by spaces, tabs and line breaks only and compared
unchanged; null and shorter texts hold no window and lose nothing. ``doc_id`` names a
document; it may be of any type but not null.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from .common import materialise

WINDOW_WORDS = 35
KEY_WORDS = 8
CROWD = 1000

_FACTORS = [pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(KEY_WORDS)]


def super_windows(words: list[bytes], length: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same minimiser: its hash, and the first and last
    window of each run (a window is named by its first word)."""
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    keys = len(words) - KEY_WORDS + 1
    least = sum(codes[i : i + keys] * np.uint64(f) for i, f in enumerate(_FACTORS))
    least = (least ^ (least >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    least ^= least >> np.uint64(29)
    at, width, reach = np.arange(keys), 1, length - KEY_WORDS + 1
    while width < reach:  # the leftmost least hash among the next ``width`` keys, doubled until it spans a window
        step = min(width, reach - width)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return least[first].astype(np.int64), first, np.append(first[1:], len(at)) - 1


@F.arrow_udf(ArrayType(LongType()))
def _minimisers(texts: pa.Array) -> pa.Array:
    return pa.array([super_windows((t.as_py() or b"").split())[0] for t in texts], pa.list_(pa.int64()))


_PACKED = "bucket long, packed binary, copies int, doc long, first int, last int"
_SPANS = "doc long, first int, last int"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _spans(places: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Join places (document, first and last window) that touch or overlap."""
    doc = first = last = None
    for d, f, l in sorted(places):
        if d == doc and f <= last + 1:
            last = max(last, l)
        else:
            if doc is not None:
                yield doc, first, last
            doc, first, last = d, f, l
    if doc is not None:
        yield doc, first, last


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into packed strings for their buckets, for repeated minimisers only.

    A string found several times in the batch is a repeat already: it travels once, without
    a document, and its places go along as rows without a string.
    """
    for batch in batches:
        places: dict[tuple[int, bytes], list[tuple[int, int, int]]] = {}
        for doc, text, repeated, crowded in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "repeated", "crowded"))):
            if not repeated:
                continue
            words, repeated, crowded = text.split(), set(repeated), set(crowded)
            for key, first, last in zip(*(a.tolist() for a in super_windows(words))):
                if key in crowded:
                    for i in range(first, last + 1):
                        window = b" ".join(words[i : i + WINDOW_WORDS])
                        places.setdefault((crc32(window) << 24 ^ key, window), []).append((doc, i, i))
                elif key in repeated:
                    places.setdefault((key, b" ".join(words[first : last + WINDOW_WORDS])), []).append((doc, first, last))
        rows = [(key, packed, len(found), *(found[0] if len(found) == 1 else (None,) * 3)) for (key, packed), found in places.items()]
        known = _spans([p for found in places.values() if len(found) > 1 for p in found])
        yield _batch(rows + [(doc, None, None, doc, first, last) for doc, first, last in known], _PACKED)


def _bucket_repeats(bucket: list[tuple]) -> list[tuple[int, int, int]]:
    """The places of the windows that occur more than once among the strings of a bucket."""
    places = [(doc, first, last) for _, packed, _, doc, first, last in bucket if packed is None]
    strings = [(packed, doc, first) for _, packed, _, doc, first, _ in bucket if packed is not None]
    windows = []
    for n, (packed, _, _) in enumerate(strings if len(strings) > 1 else ()):
        starts = list(itertools.accumulate((len(w) + 1 for w in packed.split(b" ")), initial=0))
        windows += [(packed[s : e - 1], n, i) for i, (s, e) in enumerate(zip(starts, starts[WINDOW_WORDS:]))]
    windows.sort()
    for i, (window, n, at) in enumerate(windows):
        _, doc, first = strings[n]
        if doc is not None and window in (windows[i - 1][0] if i else None, windows[i + 1][0] if i + 1 < len(windows) else None):
            places.append((doc, first + at, first + at))
    return places


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the repeated windows of each bucket; the rows of a bucket arrive one after another."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    places: list[tuple[int, int, int]] = []
    for _, bucket in itertools.groupby(rows, lambda r: r[0]):
        places += _bucket_repeats(list(bucket))
        if len(places) > 100_000:
            yield _batch(list(_spans(places)), _SPANS)
            places = []
    yield _batch(list(_spans(places)), _SPANS)


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words that the windows of their spans cover."""
    kept, sizes, removed = [], [], []
    for text, windows in zip(texts.to_pylist(), spans.to_pylist()):
        words = (text or b"").split()
        left, at = [], 0
        for first, last in sorted((s["first"], s["last"]) for s in windows or ()):
            left += words[at:first]
            at = max(at, last + WINDOW_WORDS)
        left += words[at:]
        kept.append(b" ".join(left).decode())
        sizes.append(len(words))
        removed.append(len(words) - len(left))
    return pa.StructArray.from_arrays([pa.array(kept), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` (the words kept, joined by one space),
    ``n_words`` before and ``n_removed``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))
    keys = materialise(texts.select("doc", _minimisers("text").alias("keys")), "minimisers").select("doc", F.explode("keys").alias("key"))
    counts = materialise(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-minimisers")
    wanted = keys.join(counts, "key").groupBy("doc").agg(
        F.collect_set("key").alias("repeated"), F.collect_set(F.when(F.col("n") > crowd, F.col("key"))).alias("crowded")
    )
    packed = texts.join(wanted, "doc", "left").mapInArrow(_pack, _PACKED)
    repeats = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_sort_buckets, _SPANS)
    spans = repeats.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.join(spans, "doc", "left").select(F.col("doc").alias("doc_id"), _without("text", "spans").alias("kept")).select("doc_id", "kept.*")
