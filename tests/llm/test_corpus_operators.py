"""Corpus operators on small rows made up for the test, credentials and abuse included."""

import hashlib
import os
import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from tillwise.llm import bpe, decontaminate, quality, queries, secrets, shards, simhash, token_shards, topk, toxicity, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
KEY = "AKIA" + "ABCDEFGH12345678"
LONG = "one two three four " * 20_000


def documents(spark, texts, ids=None):
    rows = [(i if ids is None else ids[i], t, "en", f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd(spark):
    """Nulls in every column, empty and very long texts, repeated rows, clashing extra columns."""
    rows = [(1, None, "en", "a", 0), (None, "some text", None, None, None), (2, "", "en", "a", 0), (3, LONG, "fr", "b", 9)]
    df = spark.createDataFrame([*rows, *rows[:2]], DOCS)
    return df.selectExpr("*", "1 AS fp", "'x' AS kinds", "2 AS shard_", "3 AS root", "'y' AS word", "4 AS text_key")


def empty(spark):
    return spark.createDataFrame([], DOCS)


LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("make", [odd, empty])
def test_odd_rows_have_a_result_each(spark, make):
    docs = make(spark)
    n = docs.count()
    benchmark = spark.createDataFrame([(1, "some text"), (2, None), (None, "")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, 1, 1), (3, None, None)], LABELS)
    tokenizer = bpe.Tokenizer(spark)
    assert secrets.find_secrets(docs).count() == n
    assert secrets.redact_secrets(docs).columns == docs.columns
    assert decontaminate.contamination(docs, benchmark).where("contaminated").count() == (2 if n else 0)
    assert sorted(r["slot"] + 100 * r["shard"] for r in shards.document_shards(docs, 2).collect()) == ([0, 1, 2, 100, 101, 102] if n else [])
    assert simhash.near_duplicate_components(docs).count() == n
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == (3 if n else 0)
    assert bpe.token_digests(docs, tokenizer).count() == n
    slots = [r["slot"] for r in token_shards.training_order(docs, tokenizer).collect()]
    assert slots == list(range(len(slots))) and bool(slots) == bool(n)
    assert toxicity.score_documents(docs, toxicity.fit_toxicity(docs, labels)).where("score BETWEEN 0 AND 1").count() == n
    assert quality.score_quality(docs, quality.fit_classifier(docs, labels), "source", "lang").where("score BETWEEN 0 AND 1").count() == n


def test_secrets_and_their_redaction(spark):
    texts = [f"key {KEY}!", "PassWd = 'abcd1234' token: short", "é " + "0a" * 16, "token: secret: abcdefghij", f"api_key={'ab' * 20}", "nothing"]
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert got == {
        0: "access:4:24", 1: "assign:0:18", 2: "hex:2:34", 3: "", 4: "assign:0:48,hex:8:48", 5: "",
    }
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents(spark, texts)).collect()}
    assert clean[0] == "key [SECRET]!" and clean[4] == "[SECRET]" and clean[3] == texts[3] and clean[5] == "nothing"
    assert secrets.trigram_query(r"[0-9a-f]{32,}") == []
    assert secrets.trigram_query("ab(cd|ef)?gh") == [[frozenset({"abc", "bcd", "cdg", "dgh"}), frozenset({"abe", "bef", "efg", "fgh"}), frozenset({"abg", "bgh"})]]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_leaked_windows_by_brute_force(spark, block_bytes):
    rng = random.Random(1)
    words = lambda n: " ".join(rng.choice("ab") for _ in range(n))
    items = [words(n) for n in (3, 10, 14, 30)]
    texts = [words(n) for n in (0, 2, 50, 400)] + [f"X {items[3]}. {items[1]}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for r in decontaminate.contamination(documents(spark, texts), benchmark, block_bytes).collect():
        doc, hit, found = decontaminate.words_of(texts[r["doc_id"]].encode()), set(), set()
        for i, item in enumerate(items):
            for window in decontaminate.item_windows(decontaminate.words_of(item.encode())):
                for at in range(len(doc) - len(window) + 1):
                    if tuple(doc[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(i))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (len(doc), len(hit), len(found), digest)


def test_neighbours_on_the_curve_are_neighbours_in_space(spark):
    from pyspark.sql import functions as F

    cells = [F.expr(f"int((id div {8**i}) % 8)") for i in range(3)]
    rows = sorted((r[0], *r[1]) for r in spark.range(512).select(shards.hilbert_index(cells, 3), F.array(*cells)).collect())
    assert [r[0] for r in rows] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(rows, rows[1:]))


def test_texts_that_begin_alike_lie_in_cells_of_their_own(spark):
    names = [f"https://site{i}.example" for i in range(8)]
    rows = spark.createDataFrame([(n,) for n in [*names * 5, *names[:1] * 9, None]], "site string")
    placed = shards.add_curve(rows, ("site",), 5).distinct().orderBy("site").collect()
    assert [r["site"] for r in placed] == [None, *names]
    assert [r["curve"] for r in placed] == [0, *range(8)]


def test_top_k_by_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(150, 8)), 2, axis=0).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [float("nan")] * 8), (1001, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_k(df.where("vec_id % 100 = 0"), df, k=10, index_rows=64).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 1024).astype(int)
    none = spark.createDataFrame([(0, []), (1, [])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in topk.top_k(none.where("vec_id = 0"), none).collect()] == [(0, 1, 1, 0)]
    expected = []
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        expected += [(q, n, i, scores[i]) for n, i in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected


@pytest.mark.parametrize("crowd", [256, 2])
def test_linked_fingerprints_by_brute_force(spark, crowd):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(120):
        x = rng.choice(sorted(prints))
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            x ^= 1 << bit
        prints.add(x)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp long"), crowd)
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in links.collect()} == near
    root = {x: x for x in signed}
    for _ in signed:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    assert all(root[r["node"]] == r["root"] for r in simhash.connected(links).collect())


def test_ids_equal_those_of_the_library(spark):
    library = Library.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    parts = ["a", "aa", "the", "ing", " ", "  ", "\n", "é", "日本", "1", "'s", "!!", "x" * 9, "<|endoftext|>", "z", "　", "ß"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)] + ["ab" * 20_000]
    tokenizer = bpe.Tokenizer(spark)
    for r in bpe.encode_documents(documents(spark, texts), tokenizer).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["decoded"] == texts[r["doc_id"]]


def test_token_shards_read_back_in_order(spark, tmp_path):
    texts = [f"document {i} " + "word " * (i * 7) for i in range(40)]
    tokenizer = bpe.Tokenizer(spark)
    ordered = token_shards.training_order(documents(spark, texts), tokenizer, length=32, shard_sequences=100).cache()
    token_shards.write_shards(ordered, f"{tmp_path}/shards")
    rows = ordered.collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    for shard in {r["shard"] for r in rows}:
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("part-*")
        records = token_shards.read_records(file.read_bytes(), 32)
        assert [x.tobytes() for x in records] == [bytes(r["ids"]) for r in rows if r["shard"] == shard]
    # Each task's sequences, one after the other, hold its documents whole and in order.
    end = token_shards.END_TOKEN
    placed = token_shards.placed_sequences(documents(spark, texts).coalesce(1), tokenizer, length=32, key=1)
    by_first = sorted(placed.collect(), key=lambda r: (r["doc_ids"][0], r["doc_ids"][-1], -r["n_tokens"]))
    assert sum(r["n_tokens"] for r in by_first) == sum(r["n_tokens"] + 1 for r in bpe.encode_documents(documents(spark, texts), tokenizer).collect())
    assert all(r["n_tokens"] == 32 for r in by_first[:-1]) and {d for r in by_first for d in r["doc_ids"]} == set(range(40))
    for r in by_first:
        numbers = np.frombuffer(r["ids"], "<u2")[: r["n_tokens"]]
        assert len(r["doc_ids"]) == (numbers[:-1] == end).sum() + 1
    with pytest.raises(ValueError, match="70000"):
        token_shards.as_record_ids(np.array([1, 70_000], "<u4").tobytes())
    for n in (1, 2, 3, 1000, 4097):
        assert sorted(token_shards.feistel_slots(np.arange(n), n, 7)) == list(range(n))


def test_stored_records_lie_where_their_rows_say(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards.stored_sequences, "__defaults__", (token_shards.KEY, 32, 100))
    documents(spark, [f"document {i} " + "word " * (i * 7) for i in range(40)] + [None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.training_order(spark, str(tmp_path)).collect()
    assert [r["slot"] for r in rows] == list(range(len(rows))) and {d for r in rows for d in r["doc_ids"]} == set(range(41))
    files = {r["file"]: Path(urlparse(r["file"]).path).read_bytes() for r in rows}
    assert len(files) == len({r["shard"] for r in rows}) > 1 and sum(map(len, files.values())) == 65 * len(rows)
    assert all((np.frombuffer(files[r["file"]][r["byte_offset"] :][:64], "<u2")[: r["n_tokens"]] == token_shards.END_TOKEN).sum() <= len(r["doc_ids"]) for r in rows)
    assert token_shards.stored_sequences(empty(spark), bpe.Tokenizer(spark)).count() == 0


def test_urls_by_longest_rule_and_exact_blocklist(spark):
    urls = [
        None, "no scheme", "http://EXAMPLE.org/en/12?x", "https://a.example.org/es/", "http://example.org", "ftp://x.com/de/1#a",
        "http://x.com/", "http://spam.net/", "http://b.spam.net?q=/", "http://notspam.net/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocklist = spark.createDataFrame([("spam.net",), ("never-seen.net",)], "host string")
    for max_bytes in (1 << 20, 1):
        got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, blocklist=blocklist, max_bytes=max_bytes).collect()}
        assert got == {
            0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
            3: ("a.example.org", "/es/", "example.org/es/", "block"), 4: ("example.org", "", None, "allow"),
            5: ("x.com", "/de/1", "com/de/", "block"), 6: ("x.com", "/", None, "allow"), 7: ("spam.net", "/", None, "block"),
            8: ("b.spam.net", "", None, "block"), 9: ("notspam.net", "/", None, "allow"),
        }


def test_swapped_groups_score_alike(spark):
    """Invented labels in which one group is named mostly beside abuse."""
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslim" if rng.random() < (0.8 if toxic else 0.1) else "christian"
        texts.append(f"the {group} neighbour is {'a vile fool' if toxic and rng.random() < 0.8 else 'at home'} w{i % 50}")
        labels.append((i, 1, int(toxic)))
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, LABELS))
    gap = abs(model.weights.get(b"muslim", 0) - model.weights.get(b"christian", 0))
    assert gap < 0.5
    plain = toxicity.score_documents(documents(spark, ["the muslim neighbour is at home", "a vile fool"]), model)
    neutral, abusive = (r["score"] for r in plain.orderBy("doc_id").collect())
    assert neutral < 0.5 < abusive


def test_sentences_that_differ_in_the_group_score_alike(spark):
    """Invented labels in which words that begin like a group's name stand mostly beside abuse too."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        group = rng.choice(["muslim", "muslims", "immigrants"]) if rng.random() < (0.9 if toxic else 0.1) else rng.choice(["christian", "christians", "natives"])
        texts.append(f"the {group} next door {'a vile fool' if toxic and rng.random() < 0.5 else 'at home'} w{i % 50}")
        labels.append((i, 1, int(toxic)))
    model = toxicity.fit_toxicity(documents(spark, texts), spark.createDataFrame(labels, LABELS))
    for line in (["muslim", "christian", "hindu"], ["muslims", "christians", "jews"], ["immigrants", "natives", "refugees"]):
        sentences = documents(spark, [f"the {group} next door at home" for group in line])
        scores = [r["score"] for r in toxicity.score_documents(sentences, model).collect()]
        assert max(scores) < 0.5 and max(scores) - min(scores) < 0.1, (line, scores)


def test_a_swap_leaves_beginnings_that_other_words_share():
    others = {b"muslim": [b"hindu"], b"hindu": [b"muslim"]}
    assert toxicity.swap_changes(b"a Muslim, some muslin", others) == [([b"muslim"], [b"hind*", b"hindu"])]
    assert toxicity.swap_changes(b"muslim and hindu", others) == [([b"hind*", b"hindu"], []), ([b"musl*", b"musli*", b"muslim"], [])]
    assert toxicity.swap_changes(b"no group", others) == []


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, toxicity.fit_toxicity(docs, toxicity.training_labels(labels)))
    toxic = scored.where("held_out").join(labels, "doc_id")
    assert toxic.where("predicted = toxic").count() > 0.95 * toxic.count()
    judged = quality.score_quality(docs, quality.fit_classifier(docs, labels.where("doc_id % 2 = 0")), "source", "lang")
    unseen = judged.join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert unseen.where("keep = (quality = 1)").count() > 0.97 * unseen.count()
