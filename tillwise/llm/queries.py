"""Corpus jobs over whole tables in a data folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, decontaminate, quality, secrets, shards, simhash, substrings, token_shards, topk, toxicity, url_filter, whitening
from .common import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier fitted to the labels not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = toxicity.training_labels(read_table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, toxicity.fit_toxicity(docs, labels))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name the component of near copies it belongs to."""
    return simhash.near_duplicate_components(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; return counts and digests."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"), bpe.Tokenizer(spark))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the words of every document that repeat ten consecutive words of a benchmark item."""
    return decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials and keys in every document."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text and from the site that it was taken from."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality.fit_classifier(docs, read_table(spark, data_dir, "labels"))
    judged = quality.own_evidence(docs.select("doc_id", "text", "source", "lang"), classifier)
    return quality.score_by_site(quality.with_sites(judged, read_table(spark, data_dir, "pages")), "host", "path")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of sixteen shards along a Hilbert curve over its metadata."""
    return shards.document_shards(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into fixed-size token records in shard files, in a keyed random
    training order, and return each record with its file and place."""
    return token_shards.stored_sequences(read_table(spark, data_dir, "documents"), bpe.Tokenizer(spark))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that several documents share, or one repeats; return per document how
    many words went and a digest of the rest."""
    kept = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in whitened components, the sixteen strongest."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
