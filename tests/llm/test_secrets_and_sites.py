"""Secrets by brute force and document quality by site; credentials and texts are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillwise.llm import quality, secrets

TOKENS = {
    "github": "ghp_" + "aB3" * 12, "gitlab": "glpat-" + "x_Y-9" * 4, "google": "AIza" + "Sy-_9" * 7, "jwt": "eyJhbGciOiJIUzI1.eyJzdWIiOiIxMjM0.c2ln_x-1",
    "login": "://admin:letmein@", "npm": "npm_" + "k7Q" * 12, "slack": "xoxb-" + "1234-abcd-" * 2, "stripe": "sk_live_" + "9zX" * 8,
    "private": "-----BEGIN RSA PRIVATE KEY-----\nMIIB\nAg==\n-----END RSA PRIVATE KEY-----",
}


def by_brute_force(text, rules):
    spans = [
        (m.start(), i, m.end(), r.kind)
        for i, r in enumerate(rules) for m in re.finditer(r.pattern, text, re.ASCII) if len(m[r.group]) >= r.min_length
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_secrets_by_brute_force(spark):
    pick = random.Random(5)
    parts = [
        *TOKENS.values(), "AKIA" + "ABCDEFGH12345678", "0a" * 17, "password", "TOKEN", '": "', "=", " := ", "abcdefgh", "é", "😀", "\n", "-", " ", "",
        "eyJ", "ghp_short", "https", "example.org/", "-----BEGIN PRIVATE KEY-----",
    ]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(600)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert spans == {i: by_brute_force(t, secrets.ALL_RULES) for i, t in enumerate(texts)}
    assert {kind for s in spans.values() for kind in re.findall(r"([a-z]+):", s)} == {r.kind for r in secrets.ALL_RULES}


@pytest.mark.parametrize("kind", TOKENS)
def test_every_token_format_is_indexed(kind):
    rule = next(r for r in secrets.TOKEN_RULES if r.kind == kind)
    query = secrets.trigram_query(rule.pattern)
    assert query and all(any(all(t in TOKENS[kind].lower() for t in some) for some in factor) for factor in query)


def test_tokens_are_masked(spark):
    texts = [f"before {token} after" for token in TOKENS.values()]
    clean = secrets.redact_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["text"] for r in clean.collect()} <= {"before [SECRET] after", "before [SECRET]after"}


def test_documents_belong_to_the_site_of_their_page(spark):
    docs = spark.createDataFrame([(i, "t", f"s{i}", "en") for i in range(5)] + [(None, None, None, None)], "doc_id long, text string, source string, lang string")
    urls = ["https://www.A.org/de/1.html", "http://b.org/fr/news/2?page=3", "http://a.org/en/2/", "http://a.org", None, "http://a.org/en/99999999999999999999"]
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, source string")
    sites = {r["doc_id"]: (r["host"], r["path"]) for r in quality.with_sites(docs, pages).collect()}
    assert sites == {0: ("s0", "en"), 1: ("a.org", "/de"), 2: ("a.org", "/en"), 3: ("s3", "en"), 4: ("s4", "en"), None: (None, None)}


def test_a_site_speaks_for_its_unsure_documents_only(spark):
    good, junk, unsure = "a calm text about bread and tea", "BUY $$$ 777 NOW!!! $$$ 999", "TEA 7 and bread $"
    rows = [(i, good if i % 200 < 190 else junk, "good.org") for i in range(200)] + [(200 + i, junk if i % 200 < 190 else good, "junk.org") for i in range(200)]
    rows += [(1000, unsure, "good.org"), (1001, unsure, "junk.org"), (1002, unsure, "alone.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string").withColumn("path", F.lit("/en"))
    labels = spark.createDataFrame([(i, int(t == good)) for i, t, _ in rows if i < 1000], "doc_id long, quality int")
    judged = {r["doc_id"]: r for r in quality.score_quality(docs, quality.fit_classifier(docs, labels), "host", "path").collect()}
    assert judged[1000]["score"] > judged[1002]["score"] > judged[1001]["score"]
    assert judged[1000]["classifier_score"] == judged[1001]["classifier_score"]
    # Nothing is known of a site but the one document: its share is that of the whole corpus.
    total = sum(r["classifier_score"] for r in judged.values()) / len(judged)
    assert judged[1002]["host_share"] == pytest.approx(total) == judged[1002]["path_share"]
    assert all(judged[i]["keep"] == (t == good) for i, t, _ in rows if i < 1000)
