"""Toxicity scores from a counterfactually regularised word classifier.

A logistic regression over the words and word beginnings that a text holds is fitted to
labelled documents; beginnings catch the inflected and compound forms of a term of abuse.
Words for groups of people are rare and often stand next to abuse, so a plain fit
learns that naming a group is toxic. Here each labelled text that names a group is
paired with copies in which the word is swapped for that of another group of the same
kind, and the fit is penalised for any difference between their scores. A swap changes
the word and all beginnings that no other word of the text shares. Only what is said
about a group can then raise a score.

Defined cases: a null text counts as empty and gets the score of a text without known
words; the words' order, case (A-Z) and repetition do not matter.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from .common import materialise

# Words for groups of people, by kind; each may be swapped for the others in its line.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "old", "young"),
    # French, German and Spanish
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "arabes", "africains", "européens"),
    ("immigrés", "réfugiés", "étrangers"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten", "araber", "afrikaner", "europäer"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "árabes", "africanos", "europeos"),
    ("inmigrantes", "refugiados", "extranjeros"),
)

SAMPLE_ROWS = 12_000  # labelled documents that the fit uses, chosen by a hash of their id
STEM_BYTES = (4, 5, 6, 7)  # lengths of the word beginnings that are features beside whole words
MIN_DOCUMENTS = 5  # sampled documents that must hold a feature
MIN_DEVIATIONS = 5.0  # standard deviations by which toxic documents must hold it more or less often than chance
SWAP_PENALTY = 10.0
SHRINKAGE = 1e-4
STEPS = 400

# Bytes of words: digits, letters with A-Z lower-cased, and all of non-ASCII; others part words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _with_beginnings(words: set[bytes]) -> set[bytes]:
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in STEM_BYTES))


def features_of(text: bytes) -> set[bytes]:
    """The distinct words of a UTF-8 text, and the beginnings of longer ones marked by ``*``."""
    return _with_beginnings(set(text.translate(_WORD_BYTES).split()))


def swap_changes(text: bytes, others: dict[bytes, list[bytes]]) -> list[tuple[list[bytes], list[bytes]]]:
    """The features that a text loses and gains in each copy with one identity term swapped
    for another; ``others`` has the terms that may stand in for each."""
    words, changes = set(text.translate(_WORD_BYTES).split()), []
    for term in sorted(words & others.keys()):
        rest = _with_beginnings(words - {term})
        for other in others[term]:
            before, after = _with_beginnings({term}) - rest, _with_beginnings({other}) - rest
            changes.append((sorted(before - after), sorted(after - before)))
    return changes


@F.arrow_udf(ArrayType(BinaryType()))
def distinct_features(texts: pa.Array) -> pa.Array:
    """``features_of`` each binary text."""
    return pa.array([list(features_of(t.as_py() or b"")) for t in texts], pa.list_(pa.binary()))


def _changes(text: Column, others: dict[bytes, list[bytes]]) -> Column:
    """``swap_changes`` of a binary text, as structs ``lost`` and ``gained``."""
    words = ArrayType(BinaryType())

    @F.arrow_udf(ArrayType(StructType([StructField("lost", words), StructField("gained", words)])))
    def run(texts: pa.Array) -> pa.Array:
        found = [[{"lost": a, "gained": b} for a, b in swap_changes(t.as_py() or b"", others)] for t in texts]
        kind = pa.list_(pa.binary())
        return pa.array(found, pa.list_(pa.struct([("lost", kind), ("gained", kind)])))

    return run(text)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that matter, and the log-odds of a text without any of them."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | Column) -> Column:
        """The probability that a text is toxic."""
        weights, bias = self.weights, self.bias
        known = weights.keys()

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            odds = [bias + math.fsum(weights[w] for w in known & features_of(t.as_py() or b"")) for t in texts]
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500))))

        return run((F.col(text) if isinstance(text, str) else text).cast("binary"))


class _Rows:
    """Sparse 0/1 rows with the two products that a linear fit needs."""

    def __init__(self, rows: list[list[int]], n_columns: int):
        self.n, self.n_columns = len(rows), n_columns
        self.row = np.repeat(np.arange(self.n), [len(r) for r in rows])
        self.column = np.array([c for r in rows for c in r], np.int64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.n)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, errors[self.row], self.n_columns)


def _curvature(x: _Rows, share: np.ndarray, lost: _Rows, gained: _Rows, penalty: np.ndarray) -> float:
    """The largest curvature of the loss, by power iteration, with a margin."""
    v, bias, size = np.ones(x.n_columns), 1.0, 1.0
    for _ in range(30):
        seen, gap = 0.25 * share * (x.times(v) + bias), penalty * (lost.times(v) - gained.times(v))
        v, bias = x.back(seen) + lost.back(gap) - gained.back(gap), float(seen.sum())
        size = max(1e-9, math.sqrt(float(v @ v) + bias * bias))
        v, bias = v / size, bias / size
    return 1.2 * size + 1e-3


def fit_weights(
    rows: list[list[int]], toxic: np.ndarray, times: np.ndarray, n_features: int,
    changes: list[tuple[list[int], list[int], int]], penalty: float = SWAP_PENALTY,
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with the counterfactual penalty, by
    accelerated proximal steps. ``times``: how many documents each row stands for.
    ``changes``: the features that a swap takes away, those that it adds, and in how many
    copies it does so."""
    x = _Rows(rows, n_features)
    lost, gained = _Rows([c[0] for c in changes], n_features), _Rows([c[1] for c in changes], n_features)
    copies = np.array([c[2] for c in changes], float)
    penalties = penalty * copies / max(1, copies.sum())
    share = times / times.sum()
    step = 1 / _curvature(x, share, lost, gained, penalties)

    weights, bias = np.zeros(n_features), 0.0
    ahead, ahead_bias, t = weights, bias, 1.0
    for _ in range(STEPS):
        error = share * (1 / (1 + np.exp(-np.clip(x.times(ahead) + ahead_bias, -500, 500))) - toxic)
        gap = (lost.times(ahead) - gained.times(ahead)) * penalties
        moved = ahead - step * (x.back(error) + lost.back(gap) - gained.back(gap))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * SHRINKAGE, 0)
        moved_bias = ahead_bias - step * error.sum()
        t, last = (1 + math.sqrt(1 + 4 * t * t)) / 2, t
        ahead, ahead_bias = moved + (last - 1) / t * (moved - weights), moved_bias + (last - 1) / t * (moved_bias - bias)
        weights, bias = moved, moved_bias
    return weights, float(bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    sample_rows: int = SAMPLE_ROWS,
    min_documents: int = MIN_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model to ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) covers.

    At most ``sample_rows`` labelled documents are used; equal texts with equal labels become
    one row that counts as many. Spark counts in how many documents, toxic and not, each
    feature occurs; the driver receives only the numbers of those kept.
    Without labelled rows of both kinds every text scores 1 or 0 alike.
    """
    wanted = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    others = {w.encode(): [o.encode() for o in line if o != w] for line in identity_terms for w in line}
    text = F.col("text").cast("binary")
    labelled = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").dropDuplicates(["doc_id"])
    sample = materialise(
        labelled.groupBy(text.alias("text"), "toxic").agg(F.count(F.lit(1)).alias("times"))
        .select("toxic", "times", distinct_features("text").alias("features"), _changes(F.col("text"), others).alias("changes")),
        "toxicity-sample",
    )
    n_rows, n_toxic = sample.agg(F.coalesce(F.sum("times"), F.lit(0)), F.coalesce(F.sum(F.col("toxic") * F.col("times")), F.lit(0))).first()
    if n_toxic in (0, n_rows):
        return ToxicityModel({}, 500.0 if n_toxic else -500.0)
    share = n_toxic / n_rows
    counted = (
        sample.select("times", (F.col("toxic") * F.col("times")).alias("toxic_times"), F.explode("features").alias("feature"))
        .groupBy("feature").agg(F.sum("times").alias("n"), F.sum("toxic_times").alias("k"))
        .where((F.col("n") >= min_documents) & F.expr(f"abs(k - n * {share}D) >= {MIN_DEVIATIONS}D * sqrt(n * {share * (1 - share)}D)"))
        .select("feature").orderBy("feature").collect()
    )
    features = list(dict.fromkeys([*others, *(bytes(r["feature"]) for r in counted)]))
    number = {w: i for i, w in enumerate(features)}

    @F.arrow_udf("array<int>")
    def numbers(found: pa.Array) -> pa.Array:
        return pa.array([sorted(number[w] for w in words if w in number) for words in found.to_pylist()], pa.list_(pa.int32()))

    rows = sorted(sample.select(numbers("features").alias("known"), "toxic", "times").collect())
    swaps = (
        sample.select("times", F.explode("changes").alias("c")).groupBy("c.lost", "c.gained").agg(F.sum("times").alias("copies"))
        .orderBy("lost", "gained").collect()
    )
    known = lambda words: [number[w] for w in map(bytes, words) if w in number]
    weights, bias = fit_weights(
        [r["known"] for r in rows], np.array([r["toxic"] for r in rows], float), np.array([r["times"] for r in rows], float),
        len(features), [(known(r["lost"]), known(r["gained"]), r["copies"]) for r in swaps],
    )
    return ToxicityModel({features[i]: float(weights[i]) for i in np.flatnonzero(weights)}, bias)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that a fit may use: a fifth of all ids, by checksum, is held out."""
    return labels.where(~held_out("doc_id"))


def held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out`` (its label may not train), ``score``
    (0 to 1, higher is likelier toxic) and ``predicted`` (1 from a score of 0.5)."""
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without those that the model scores 0.5 or more."""
    return docs.where(model.score("text") < 0.5)
