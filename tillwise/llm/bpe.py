"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can be the last one of its BPE
encoding. An automaton over the vocabulary reports all tokens that end at a position;
the right one is the token compatible with the last token of the prefix before it: the
two would stay apart if BPE ran over their joined bytes. Storing that token for each
prefix and following the back-pointers from the end gives exactly the ids that merging
by rank gives, in time linear in the text, however long a run without spaces is.

Defined cases: a null text counts as empty, and an empty text has no ids. A special
token's own string inside a text becomes that token, as the tokenizer file asks.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern of byte-level BPE tokenizers: contractions, words, numbers, symbols, spaces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same split for text of ASCII and Latin letters only, in terms the faster standard module knows.
LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_SPLIT = rf" ?[{LATIN}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\t-\r {LATIN}0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"

MEMO_ENTRIES = 300_000  # pieces in each of the two generations that a Python worker remembers
SHORT = 64  # bytes of a piece whose prefixes are remembered across pieces
NEVER = 1 << 60


def _token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    symbols = _byte_symbols()
    plain = {i: bytes(symbols[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    return plain | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixEncoder(dict):
    """Maps a piece of text (the split pattern's match) to its ids as little-endian uint32
    bytes; pieces seen before are looked up, others encoded."""

    def __init__(self, tokenizer_json: bytes):
        super().__init__()
        self.older: dict[str, bytes] = {}
        spec = json.loads(tokenizer_json)
        vocab, token_bytes = spec["model"]["vocab"], _token_bytes(spec)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.rank: dict[tuple[int, int], int] = {}
        self.formed: dict[int, int] = {}  # rank of the merge that forms a token
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.rank[pair] = rank
            if whole not in self.formed:
                self.formed[whole], self.parts[whole] = rank, pair
        self.matches = ahocorasick.Automaton()
        self.whole = {token_bytes[i].decode("latin-1"): i for i in vocab.values()}
        self.length = {i: len(data) for data, i in self.whole.items()}
        for data, i in self.whole.items():
            self.matches.add_word(data, (i, len(data)))
        self.matches.make_automaton()
        self.any_pieces = regex.compile(SPLIT).findall
        self.latin_pieces = re.compile(LATIN_SPLIT).findall
        self.beyond_latin = re.compile(rf"[^\t-\r -~{LATIN}]").search
        self.known_pairs: dict[int, bool] = {}
        self.last_tokens: dict[str, int] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE over the joined bytes of two tokens yields just these two.

        Walks back through the merges that formed both tokens. At each time one piece
        of either side touches the boundary; the tokens are incompatible if these two
        pieces had a merge due before either was used up in its own token. Of equal
        merges the leftmost comes first.
        """
        a, b, a_used, b_used, fits = left, right, NEVER, NEVER, True
        while True:
            due = self.rank.get((a, b), NEVER)
            if due < a_used and due <= b_used and due < NEVER:
                fits = False
                break
            a_formed, b_formed = self.formed.get(a, -1), self.formed.get(b, -1)
            if a_formed > b_formed:
                a_used, a = a_formed, self.parts[a][1]
            elif b_formed >= 0:
                b_used, b = b_formed, self.parts[b][0]
            else:
                break
        if len(self.known_pairs) >= 2 * MEMO_ENTRIES:
            self.known_pairs.clear()
        self.known_pairs[left << 32 | right] = fits
        return fits

    def last_token(self, prefix: str) -> int:
        """The last token of a short prefix. Words that begin alike share the work: what a
        prefix ends with does not depend on what follows it."""
        whole, last_tokens = self.whole, self.last_tokens
        if prefix in whole:
            return whole[prefix]
        for start in range(1, len(prefix)):
            end = prefix[start:]
            if end in whole:
                before, token = prefix[:start], whole[end]
                left = last_tokens[before] if before in last_tokens else self.last_token(before)
                pair = left << 32 | token
                if self.known_pairs[pair] if pair in self.known_pairs else self.compatible(left, token):
                    break
        last_tokens[prefix] = token
        return token

    def encode_piece(self, piece: str) -> list[int]:
        data = piece if piece.isascii() else piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if data in self.whole:
            return [self.whole[data]]
        if len(data) <= SHORT:
            if len(self.last_tokens) >= MEMO_ENTRIES // 2:
                self.last_tokens.clear()
            ids, last_tokens, length = [], self.last_tokens, self.length
            while data:
                token = last_tokens[data] if data in last_tokens else self.last_token(data)
                ids.append(token)
                data = data[: -length[token]]
            return ids[::-1]
        known, compatible = self.known_pairs.get, self.compatible
        last = [-1] * len(data)  # the last token of the prefix that ends at each byte
        start = [0] * len(data)
        for end, (token, length) in self.matches.iter(data):
            if last[end] < 0:
                before = end - length
                if before >= 0:
                    left = last[before]
                    fits = known(left << 32 | token)
                    if not (compatible(left, token) if fits is None else fits):
                        continue
                last[end], start[end] = token, before
        ids, at = [], len(data) - 1
        while at >= 0:
            ids.append(last[at])
            at = start[at]
        return ids[::-1]

    def pieces(self, text: str) -> list[str]:
        return self.any_pieces(text) if self.beyond_latin(text) else self.latin_pieces(text)

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            found = self.encode_piece(piece)
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= MEMO_ENTRIES:  # pieces in use move on from the older generation, the rest go
            self.older = dict(self)
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        if self.special_split and any(s in text for s in self.special):
            parts = self.special_split.split(text)
            return b"".join(np.array([self.special[p]], "<u4").tobytes() if p in self.special else self.joined(p) for p in parts)
        return self.joined(text)

    def joined(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> PrefixEncoder:
    return PrefixEncoder(tokenizer_json)


@functools.lru_cache(maxsize=2)
def _decoder(tokenizer_json: bytes) -> list[bytes | None]:
    known = _token_bytes(json.loads(tokenizer_json))
    return [known.get(i) for i in range(max(known) + 1)]


def decode_ids(ids: bytes, token_bytes: list[bytes | None]) -> str:
    """The text of little-endian uint32 ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class Encoding:
    """Called in a Python worker, gives the function from a text to its ids."""

    def __init__(self, spec: Broadcast):
        self.spec = spec

    def __call__(self) -> Callable[[str], bytes]:
        return _encoder(self.spec.value).encode


class Tokenizer:
    """BPE encoding and decoding of columns with one tokenizer file.

    The file is read on the driver, so executors need no copy of it; each Python worker
    builds the tables once.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, "rb") as f:
            spec = spark.sparkContext.broadcast(f.read())

        self.encoder = Encoding(spec)

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            run = Encoding(spec)()
            return pa.array([run(t.as_py() or "") for t in texts], pa.binary())

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            table = _decoder(spec.value)
            return pa.array([None if i.as_py() is None else decode_ids(i.as_py(), table) for i in ids], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: str | Column) -> Column:
        """The ids of a text column as binary, each id a little-endian unsigned 32-bit integer."""
        return self._encode(text)

    def decode(self, ids: str | Column) -> Column:
        """The text that binary ids stand for; null stays null."""
        return self._decode(ids)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids`` (binary, as ``Tokenizer.encode``
    gives them) and ``decoded``, the text decoded from those ids."""
    return (
        docs.select("doc_id", tokenizer.encode("text").alias("ids"))
        .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", tokenizer.decode("ids").alias("decoded"))
    )


def token_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Per document the token count and SHA-256 digests of its ids and of the decoded text,
    with which two tokenised copies of a corpus can be compared without the texts."""
    return encode_documents(docs, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
