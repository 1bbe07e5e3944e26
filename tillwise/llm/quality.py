"""Document quality by hierarchical empirical Bayes.

A classifier reads each document by itself. Where it is unsure, the company a document
keeps helps: a site that mostly publishes good text rarely publishes junk. The mean
evidence of all documents of a host, and of each path on it, is taken as data about the
site's true share of good documents. These shares are shrunk: a path towards its host, a
host towards the whole corpus, and the more so the fewer documents it has. How strongly is
read from the corpus itself, by how much shares differ between sites beyond chance. A
document's own evidence is left out of its site's, so that it counts once.

Defined cases: a null text counts as empty; null hosts or paths form a site of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .common import materialise
from .url_filter import with_host_and_path

SAMPLE_ROWS = 20_000  # labelled documents that the classifier is fitted to, chosen by a hash of their id
STEPS = 60
RIDGE = 1e-3

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?")


def text_measures(text: bytes) -> list[float]:
    """Shares of symbols, capitals, digits and distinct words, words that repeat the one
    before, and the logarithm of the number of words; steep functions of each where texts
    go from normal to junk."""
    size, words = len(text) + 1, text.split()
    n = len(words) + 1
    share = lambda characters: (size - 1 - len(text.translate(None, characters))) / size
    symbols, capitals, digits = map(share, (_SYMBOLS, _UPPER, _DIGITS))
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    squash = lambda x, half: x / (x + half)
    return [
        squash(symbols, 0.02), squash(capitals, 0.1), squash(digits, 0.1), squash(repeats, 0.05),
        len(set(words)) / n, float(np.log(n)) / 10,
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def measures(texts: pa.Array) -> pa.Array:
    """``text_measures`` of each binary text."""
    return pa.array([text_measures(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[float]:
    """Bias and weights of a logistic regression of ``quality`` (0/1) on the text measures,
    by Newton's method, from at most ``sample_rows`` labelled documents."""
    wanted = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
        .select("quality", measures(F.col("text").cast("binary")).alias("x")).collect()
    )
    if not rows:
        return [0.0] * (1 + len(text_measures(b"")))
    x = np.array([[1.0, *r["x"]] for r in rows])
    y = np.array([float(r["quality"]) for r in rows])
    weights = np.zeros(x.shape[1])
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) / len(y) - RIDGE * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step * min(1, 4 / max(1e-9, np.abs(step).max()))
    return weights.tolist()


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def own_evidence(docs: DataFrame, classifier: list[float]) -> DataFrame:
    """``docs`` with ``odds``, the log-odds of good quality by the text alone, in place of ``text``."""
    bias, *weights = classifier
    odds = sum((F.get("x", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(bias))
    others = [c for c in docs.columns if c not in ("text", "odds", "x")]
    return docs.select(*others, measures(F.col("text").cast("binary")).alias("x")).select(*others, odds.alias("odds"))


def with_sites(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """``docs`` with ``host`` and ``path`` of the page that each was taken from.

    The last number in the path of a page's url is the id of its document; the path counts up
    to its first section, the host without ``www.`` or ``m.``. Of several pages the first in
    alphabetical order counts. For documents without a page, ``source`` and ``lang`` stand in.
    """
    site = F.struct(F.regexp_replace("host", r"^(www|m)\.", "").alias("host"), F.regexp_extract("path", "^/[^/]*", 0).alias("path"))
    sites = (
        with_host_and_path(pages.select("url"))
        .select(F.regexp_extract("path", r"/([0-9]+)[^0-9]*$", 1).try_cast("long").alias("_page_of"), site.alias("_site"))
        .where("_page_of IS NOT NULL").groupBy("_page_of").agg(F.min("_site").alias("_site"))
    )
    on_page = F.col("_site").isNotNull()
    return docs.join(sites, docs["doc_id"] == F.col("_page_of"), "left").select(
        *[docs[c] for c in docs.columns if c not in ("host", "path")],
        F.when(on_page, F.col("_site.host")).otherwise(docs["source"]).alias("host"),
        F.when(on_page, F.col("_site.path")).otherwise(docs["lang"]).alias("path"),
    )


def _prior_worth(sites: DataFrame, towards: Column, total: float) -> float:
    """How many documents the prior of ``sites`` (n, good) is worth, given the share
    ``towards`` which each is shrunk.

    It fits the spread of shares between sites: with mean m and variance v of the true
    shares, m (1 - m) / v - 1. The spread that chance alone would give is taken off first.
    """
    seen = F.col("good") / F.col("n")
    spread, chance, weight = sites.agg(
        F.sum(F.col("n") * (seen - towards) ** 2), F.sum(towards * (1 - towards)), F.sum("n")
    ).first()
    between = max(1e-6, ((spread or 0) - (chance or 0)) / max(1.0, float(weight or 0)))
    return max(1.0, total * (1 - total) / between - 1)


def score_quality(docs: DataFrame, classifier: list[float], host: str, path: str) -> DataFrame:
    """``score_by_site`` of documents with their ``text``."""
    return score_by_site(own_evidence(docs.select("doc_id", "text", host, path), classifier), host, path)


def score_by_site(judged: DataFrame, host: str, path: str) -> DataFrame:
    """One row per document with its ``own_evidence``: ``doc_id``, ``classifier_score`` from its
    text alone, the ``host_share`` and ``path_share`` of good documents among the others there
    after shrinking, ``score`` from all of them (0 to 1) and ``keep`` (a score of 0.5 or more)."""
    site = F.struct(F.col(host).alias("host"), F.col(path).alias("path")).alias("site")
    alone = materialise(judged.select("doc_id", site, "odds", (1 / (1 + F.exp(-F.col("odds")))).alias("p")), "quality")
    paths = materialise(alone.groupBy("site").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("good")), "quality-sites")
    n, good = paths.agg(F.sum("n"), F.sum("good")).first()
    total = min(0.999, max(0.001, good / n)) if n else 0.5

    def share(among: str, worth: float, towards: Column, without: Column = F.lit(0), fewer: int = 0) -> Column:
        return (F.col(f"{among}good") - without + worth * towards) / (F.col(f"{among}n") - fewer + worth)

    hosts = paths.groupBy(F.struct("site.host").alias("of")).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    host_worth = _prior_worth(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good")), F.lit(total), total)
    sites = materialise(paths.join(hosts, F.struct("site.host") == F.col("of")).drop("of"), "quality-sites")
    path_worth = _prior_worth(sites, share("host_", host_worth, F.lit(total)), total)
    return (
        alone.join(sites, "site")
        .withColumn("host_share", share("host_", host_worth, F.lit(total), F.col("p"), 1))
        .withColumn("path_share", share("", path_worth, F.col("host_share"), F.col("p"), 1))
        .withColumn("score", 1 / (1 + F.exp(_odds(F.lit(total)) - F.col("odds") - _odds(F.col("path_share")))))
        .select("doc_id", F.col("p").alias("classifier_score"), "host_share", "path_share", "score", (F.col("score") >= 0.5).alias("keep"))
    )
