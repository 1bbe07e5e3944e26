"""Secret scans through a trigram inverted index.

Every rule is a regular expression. From each one a Boolean query over trigrams is
derived: texts that lack them cannot match. The index holds, for each trigram that some
query asks for, the texts that contain it; intersecting these postings gives the
candidates, and only candidates are verified with the expression itself. A rule without
mandatory trigrams, such as a run of hex digits, scans every text.

Postings name texts by a 64-bit hash, so copies share them; a hash collision only adds a
candidate. All work on the data runs in built-in Spark expressions.

Defined cases: a null text counts as empty; positions count code points, ends exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import materialise

_parser = re._parser
MAX_STRINGS = 64  # literal alternatives that a part of a rule may have and still be indexed


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the group that must have ``min_length`` characters.

    Matches are leftmost and do not overlap; too short ones are dropped afterwards.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Formats that services publish for their tokens and keys, each with a prefix of its own.
TOKEN_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,64}@"),
    Rule("npm", r"npm_[A-Za-z0-9]{36}"),
    Rule("private", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
)
ALL_RULES = RULES + TOKEN_RULES


def _strings(nodes) -> tuple[set[str] | None, list[set[str]]]:
    """The few strings that a parsed pattern can match, or None; and the sets of strings of
    which any match must contain one each."""
    exact, factors = {""}, []

    def close() -> None:
        nonlocal exact
        if exact and min(map(len, exact)) >= 3:
            factors.append(exact)
        exact = {""}

    whole = True
    for op, value in nodes:
        name, options, inner = str(op), None, []
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            options, inner = _strings(value[3])
        elif name == "BRANCH":
            parts = [_strings(branch)[0] for branch in value[1]]
            options = None if None in parts else set().union(*parts)
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            low, high, item = value
            options, inner = _strings(item)
            if (low, high) == (0, 1) and options is not None:
                options, inner = options | {""}, []
            elif (low, high) != (1, 1):
                options, inner = None, inner if low else []
        if options is not None and len(exact) * len(options) <= MAX_STRINGS:
            exact = {a + b for a, b in product(exact, options)}
        else:
            close()
            factors += inner
            whole = False
    if whole:
        return exact, factors
    close()
    return None, factors


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """A Boolean query over lower-cased trigrams that every match of a pattern fulfils: of
    each list, all trigrams of one set at least. An empty query means a full scan."""
    exact, factors = _strings(_parser.parse(pattern))
    if exact and min(map(len, exact)) >= 3:
        factors = [*factors, exact]
    query = []
    for factor in factors:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in factor}
        query.append(sorted((s for s in sets if not any(other < s for other in sets)), key=sorted))
    return query


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``(trigram, text_key)`` for each text that holds one of ``trigrams``
    in any case."""
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return (
        docs.select(_text_key().alias("text_key"), F.lower("text").alias("lowered"))
        .select("text_key", F.explode(present).alias("trigram"))
        .distinct()
    )


def candidates(postings: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """``(text_key, kinds)``: the rules whose trigram query a text fulfils."""

    def fulfils(query: list[list[frozenset[str]]]) -> Column:
        holds = lambda trigrams: reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(trigrams)])
        return reduce(Column.__and__, [reduce(Column.__or__, map(holds, factor)) for factor in query])

    kinds = F.array_compact(F.array(*[F.when(fulfils(q), F.lit(kind)) for kind, q in queries.items()]))
    return (
        postings.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
        .select("text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's valid matches: struct(start, kind's place in the rules, end, kind)."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("found"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("checked"),
    )
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def add(done: Column, piece: Column) -> Column:
        start = done.at + piece.gap
        end = start + F.coalesce(piece.found, F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        valid = piece.checked >= rule.min_length
        return F.struct(end.alias("at"), F.when(valid, F.concat(done.spans, F.array(span))).otherwise(done.spans).alias("spans"))

    return F.when(
        F.regexp_like(text, pattern),
        F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done.spans),
    ).otherwise(none)


def add_secrets(docs: DataFrame, rules: tuple[Rule, ...] = ALL_RULES, name: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``name`` of all secrets: struct(start, place, end, kind),
    in order of start and then of the rules."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    text = F.coalesce(docs["text"], F.lit(""))
    kinds = F.array().cast("array<string>")
    joined = docs
    if queries:
        trigrams = sorted({t for q in queries.values() for factor in q for s in factor for t in s})
        found = materialise(candidates(trigram_postings(docs, trigrams), queries), "secret-candidates")
        joined = docs.join(found, _text_key() == found["text_key"], "left")
        kinds = F.coalesce(found["kinds"], kinds)
    nothing = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    spans = [
        F.when(F.array_contains(kinds, r.kind), _spans(text, r, i)).otherwise(nothing) if r.kind in queries else _spans(text, r, i)
        for i, r in enumerate(rules)
    ]
    return joined.select(*[docs[c] for c in docs.columns], F.array_sort(F.concat(*spans)).alias(name))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """One row per document: ``doc_id``, the number of secrets of each kind (``n_<kind>``),
    ``spans`` (``kind:start:end`` of all, comma-joined) and ``base_sha256``, the digest of
    the spans of ``RULES`` alone."""
    base = [r.kind for r in RULES]
    found = add_secrets(docs.select("doc_id", "text"), rules)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(r.kind) for r in rules if r.kind in base],
        F.sha2(_listed(F.filter("secrets", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"), *[count(r.kind) for r in rules if r.kind not in base],
    )


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = ALL_RULES, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; texts without one stay as
    they are. Secrets that overlap become one mark."""
    text = F.col("text")

    def copy(done: Column, s: Column) -> Column:
        fresh = s.start >= done.at
        kept = F.array(F.substring(text, done.at + 1, s.start - done.at), F.lit(mark))
        return F.struct(
            F.greatest(done.at, s.end).alias("at"),
            F.when(fresh, F.concat(done.parts, kept)).otherwise(done.parts).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        "_secrets", start, copy,
        lambda done: F.concat(F.array_join(done.parts, ""), F.substring(text, done.at + 1, F.length(text))),
    )
    return (
        add_secrets(docs, rules, "_secrets")
        .withColumn("text", F.when(F.size("_secrets") > 0, masked).otherwise(text))
        .drop("_secrets")
    )
