"""Near-duplicate documents by SimHash, linked through deletion-variant signatures.

A text's fingerprint has 64 bits: each bit is set if it is set in over half of the
XXH64 hashes of the text's word shingles. Two fingerprints link when they differ in at
most ``MAX_BITS`` bits, and linked fingerprints form components.

Fingerprints are cut into only two 32-bit halves, so of a linked pair one half differs
in at most one bit. Every distinct fingerprint is indexed under each half with one bit
deleted (64 signatures); an equality join on the signature finds each linked pair, and
the bit distance verifies it. Where many fingerprints share a signature, they are
indexed again by that signature and the halves of the bits that it leaves open, so no
bucket is ever compared all against all beyond ``CROWD`` members.

Defined cases: a null text counts as empty; texts without words have fingerprint zero
and link like any other; equal texts always share a component; a component whose rows
all lack a doc_id has a null component_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .common import ASCII_LOWER, materialise

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CROWD = 256  # fingerprints under one signature that are still compared directly
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes) -> int:
    """The 64-bit SimHash of a UTF-8 text: lower-case A-Z, words parted by ASCII spaces."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    if n == 1:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    digest, set_in = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        to = min(n, at + HASHES_AT_ONCE)
        spans = zip(starts[at:to].tolist(), ends[at + SHINGLE_WORDS - 1 : to + SHINGLE_WORDS - 1].tolist(), strict=True)
        hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in spans], "<u8", to - at)
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """``text_fingerprint`` of each binary text, as a signed long."""
    return pa.array(np.array([text_fingerprint(t.as_py() or b"") for t in texts], np.uint64).view(np.int64))


def _signatures(index: DataFrame, width: int) -> DataFrame:
    """Index each row under both ``width``-bit parts of its open bits (from bit ``open_at``),
    each with one of the part's bits deleted."""
    return (
        index.select("fp", "signature", "open_at", F.explode(F.sequence(F.lit(0), F.lit(2 * width - 1))).alias("v"))
        .selectExpr(
            "fp", "signature",
            f"int(open_at + (v div {width}) * {width}) AS part_at",
            f"int(open_at + (1 - v div {width}) * {width}) AS open_at",
            f"int(v % {width}) AS deleted",
        )
        .selectExpr(
            "fp", "part_at", "open_at", "deleted",
            f"xxhash64(signature, part_at, deleted, fp & shiftleft({(1 << width) - 1}L, part_at)"
            " & ~shiftleft(1L, part_at + deleted)) AS signature",
        )
    )


def fingerprint_links(fingerprints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of distinct ``fp`` values that differ in 1 to 3 bits,
    but in crowded buckets found through narrower signatures."""
    index = fingerprints.select("fp", F.lit(0).cast("long").alias("signature"), F.lit(0).alias("open_at"))
    links = None
    for width in (32, 16, 8):
        shared = materialise(
            _signatures(index, width)
            .withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("signature")))
            .where("members > 1"),
            "simhash-signatures",
        )
        direct = shared if width == 8 else shared.where(F.col("members") <= crowd)
        a, b = direct.alias("a"), direct.select("fp", "signature").alias("b")
        # A pair that agrees in the whole part meets under each deleted bit; one of these is enough.
        part = f"(a.fp ^ b.fp) & shiftleft({(1 << width) - 1}L, a.part_at)"
        found = a.join(
            b,
            F.expr(
                f"a.signature = b.signature AND a.fp < b.fp AND bit_count(a.fp ^ b.fp) <= {MAX_BITS}"
                f" AND ({part} = shiftleft(1L, a.part_at + a.deleted) OR ({part} = 0 AND a.deleted = 0))"
            ),
        ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
        links = found if links is None else links.union(found)
        index = shared.where(F.col("members") > crowd).select("fp", "signature", "open_at")
        if width == 8 or index.isEmpty():
            return links.distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``links`` (a, b): the root is the
    smallest node that can be reached.

    Alternates two contractions until nothing changes: each node hangs its larger
    neighbours under its smallest neighbour, then its smaller ones. The links stay as
    many as the nodes, and the rounds grow with the logarithm of a chain's length.
    """
    edges = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = materialise(small.distinct(), "links")


def _components(prints: DataFrame, crowd: int) -> DataFrame:
    """For each distinct ``fp`` of ``prints`` (doc_id, fp): its component's ``root``
    fingerprint and ``component_id``, the component's smallest doc_id."""
    distinct = materialise(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = materialise(connected(fingerprint_links(distinct, crowd)), "components")
    linked = distinct.join(roots, F.col("fp") == F.col("node")).select("fp", "first_id", "root")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "root").select("fp", "root", "component_id")
    return materialise(
        distinct.join(linked, "fp", "left").select(
            "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "components",
    )


def near_duplicate_components(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links."""
    prints = materialise(docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fp")), "fingerprints")
    return prints.join(_components(prints, crowd), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest doc_id, of
    equal ids that with the smallest text hash; of fully repeated rows one stays."""
    text_hash = F.xxhash64("text").alias("text_hash")
    prints = materialise(
        docs.select("doc_id", text_hash, fingerprint(F.col("text").cast("binary")).alias("fp")), "fingerprints"
    )
    rows = prints.groupBy("fp", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "copies"))
    kept = materialise(
        rows.join(_components(prints, crowd), "fp").groupBy("root").agg(first.alias("k")).select("k.*"), "kept"
    )

    def matching(keys: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_hash"])
        return docs.join(keys, same, "left_semi")

    repeated = kept.where("copies > 1")
    single = matching(kept.where("copies = 1"))
    return single if repeated.isEmpty() else single.union(matching(repeated).dropDuplicates(["doc_id", "text"]))
