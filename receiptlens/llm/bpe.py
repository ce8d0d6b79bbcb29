"""Byte-level BPE encoding and decoding with a lazily determinised transducer.

A text is cut by the vocabulary's split pattern, and each piece is encoded on its
own. Encoding never runs the merge loop over a piece. It uses the property that a
token sequence is the BPE encoding of its bytes exactly when every neighbouring
pair is (``encode(a + b) == [a, b]``), so every prefix of a piece has one valid last
token. A state of the transducer stands for all ends of the prefix from which a
vocabulary token may still be growing. The longest of them implies the others, so
there are no more states than nodes in the vocabulary's trie, whatever the texts.
Reading a byte leads to the next state, which names the tokens that can end there; the
longest that may stand after the last token before it is the last token of the prefix.
When no token is growing any more, the tokens up to here are certain and are emitted,
so the lookahead is bounded by the longest token that can still match. Transitions
and pairs of tokens are worked out when first met and then looked up.

Decoding concatenates token bytes and turns them into text piece by piece; a small
UTF-8 state holds back the bytes of a character that is not complete yet.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.llm.storage import table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
START = -1
EMIT_BYTES = 64  # certain tokens are emitted once there are so many bytes of them
DECODE_TOKENS = 65_536
SMALL = {"max_states": 120_000, "max_pieces": 250_000}  # for processes that other operators have used before

ROUND_TRIP = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType()),
])


class Transducer:
    """Encoder and decoder for one rank file (``base64-token rank`` per line).

    ``max_states`` bounds the transitions that are looked up and the pairs of tokens, and
    ``max_pieces`` the words; when one of these is full it is emptied and made again on
    demand, which never changes a result.
    """

    def __init__(self, rank_file: bytes, max_states: int = 350_000, max_pieces: int = 800_000) -> None:
        pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        pattern = regex.compile(SPLIT_PATTERN)
        self.split, self.split_iter = pattern.findall, pattern.finditer
        self.child: dict[int, int] = {}
        self.ends: list[tuple] = [()]  # tokens that end at a node with their lengths, the longest first
        self.grows: list[bool] = [False]
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                self.grows[node] = True
                step = node << 8 | byte
                if step not in self.child:
                    self.child[step] = len(self.ends)
                    self.ends.append(())
                    self.grows.append(False)
                node = self.child[step]
            if node:
                self.ends[node] = ((rank, len(token)),)
        self._link()
        self.max_states, self.max_pieces = max_states, max_pieces
        self.blank_run = re.compile(r"\s |^ | (?:\s|$)").search
        self.edges: dict[int, tuple] = {}
        self.pieces: dict[str, bytes] = {}  # words after a space, with their packed ids
        self.moves: dict[int, int] = {}  # node and byte to the next node
        self.pairs: dict[int, bool] = {}  # two tokens to whether the second can stand after the first

    def _link(self) -> None:
        """Find the node of each node's longest proper end, shorter nodes first, and add the tokens that end there."""
        self.shorter = array("i", bytes(4 * len(self.ends)))
        below: dict[int, list[int]] = {}
        for step in self.child:
            below.setdefault(step >> 8, []).append(step)
        level = [0]
        while level:
            steps = [step for node in level for step in below.get(node, ())]
            for step in steps:
                node, parent = self.child[step], step >> 8
                if parent:
                    self.shorter[node] = self._next(self.shorter[parent], step & 255)
                    self.ends[node] += self.ends[self.shorter[node]]
            level = [self.child[step] for step in steps]

    def _next(self, node: int, byte: int) -> int:
        """The longest end of the bytes at ``node`` and ``byte`` that begins a token."""
        while (found := self.child.get(node << 8 | byte)) is None and node:
            node = self.shorter[node]
        return found or 0

    def _edges(self, token: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]], bool]:
        """How merging builds ``token``: its first and last parts, each with the rank that ends it.

        The flag tells whether the merge rule reaches the token at all.
        """
        known = self.edges.get(token)
        if known is None:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            first, last = [], []
            while len(parts) > 1:
                options = [(self.ranks[both], i) for i, both in enumerate(map(bytes.__add__, parts, parts[1:]))
                           if both in self.ranks]
                if not options:
                    break
                rank, i = min(options)
                if i == 0:
                    first.append((parts[0], rank))
                if i == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            first.append((parts[0], math.inf))
            last.append((parts[-1], math.inf))
            known = self.edges[token] = (first, last, len(parts) == 1)
        return known

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand after ``before``: no merge joins parts across their border.

        A merge across the border wins over a later one inside either token, and over
        an equal one to its right, as merging goes by rank and then from the left.
        """
        first, _, reached = self._edges(token)
        if before == START or not reached:
            return reached
        for left, left_ends in self._edges(before)[1]:
            for right, right_ends in first:
                rank = self.ranks.get(left + right)
                if rank is not None and rank < left_ends and rank <= right_ends:
                    return False
        return True

    def _move(self, node: int, byte: int) -> int:
        """Make the transition of ``node`` on ``byte``."""
        if len(self.moves) >= self.max_states:
            self.moves.clear()
        found = self.moves[node << 8 | byte] = self._next(node, byte)
        return found

    def _pair(self, before: int, token: int) -> bool:
        """Work out whether ``token`` can stand after ``before``."""
        if len(self.pairs) >= self.max_states:
            self.pairs.clear()
        found = self.pairs[before << 32 | token] = self._follows(before, token)
        return found

    def _growing(self, node: int) -> bool:
        """Whether any token may still be growing at ``node``."""
        while node and not self.grows[node]:
            node = self.shorter[node]
        return node != 0

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece: a piece that is itself a token stays whole."""
        if data in self.ranks:
            return [self.ranks[data]]
        moves, pairs, ends = self.moves, self.pairs, self.ends
        node, out, last = 0, [], [START]  # the last token of each prefix since the last emission
        for byte in data:
            after = moves.get(node << 8 | byte)
            node = self._move(node, byte) if after is None else after
            for token, length in ends[node]:
                before = last[-length]
                fits = pairs.get(before << 32 | token)
                if self._pair(before, token) if fits is None else fits:
                    last.append(token)
                    break
            else:
                last.append(START)
            if len(last) > EMIT_BYTES and not self._growing(node):
                out.extend(self._settled(last))
                del last[:-1]
        out.extend(self._settled(last))
        return out

    def _packed_pieces(self, text: str) -> bytes:
        """Packed ids of a part of a text, cut by the split pattern."""
        parts = []
        for piece in [text] if text[1:].isalpha() and text[0] == " " else self.split(text):
            known = self.pieces.get(piece[1:]) if piece[0] == " " else None
            parts.append(known or array("I", self.encode_piece(piece.encode())).tobytes())
        return b"".join(parts)

    def _learnt(self, word: str) -> bytes:
        """Packed ids of a word after a space, looked up the next time if it is short."""
        ids = self._packed_pieces(" " + word)
        if len(word) <= 64:
            if len(self.pieces) >= self.max_pieces:
                self.pieces.clear()
            self.pieces[word] = ids
        return ids

    def _settled(self, last: list[int]) -> list[int]:
        """Tokens of the bytes read since the last emission, from the last token of each prefix."""
        end, found = len(last) - 1, []
        while end:
            found.append(last[end])
            end -= self.lengths[found[-1]]
        return found[::-1]

    def words(self, text: str) -> list[str]:
        """Cut before single spaces between other characters, where the split pattern always cuts."""
        words = text.split(" ")
        if not self.blank_run(text):
            return words
        joined = [words[0]]
        for word in words[1:]:
            before = joined[-1]
            if word and before and not word[0].isspace() and not before[-1].isspace():
                joined.append(word)
            else:
                joined[-1] = f"{before} {word}"
        return joined

    def packed_ids(self, text: str) -> bytes:
        """Token ids of a whole text as unsigned 32-bit integers; no string in it is a special token."""
        words = self.words(text)
        parts = list(map(self.pieces.get, words))
        parts[0] = self._packed_pieces(words[0])
        if None in parts:
            parts = [self._learnt(word) if ids is None else ids for word, ids in zip(words, parts, strict=True)]
        return b"".join(parts)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return np.frombuffer(self.packed_ids(text), "uint32").tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_text(self, ids: list[int]) -> Iterator[str]:
        """Text of ``ids`` in order, in parts that end at whole characters."""
        stream = Utf8Stream()
        for start in range(0, len(ids), DECODE_TOKENS):
            yield stream.feed(self.decode(ids[start:start + DECODE_TOKENS]))
        yield stream.end()


class Utf8Stream:
    """Incremental UTF-8 reader: its state is the incomplete character at the end of the input so far."""

    def __init__(self) -> None:
        self.held = b""

    @staticmethod
    def _open_bytes(data: bytes) -> int:
        """How many bytes at the end belong to a character that needs more."""
        for back in range(1, min(4, len(data) + 1)):
            byte = data[-back]
            if byte >= 0xC0:
                needs = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                return back if back < needs else 0
            if byte < 0x80:
                return 0
        return 0

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data) - self._open_bytes(data)
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def end(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


_COMPILED: WeakKeyDictionary[Broadcast, tuple[dict[str, int], Transducer]] = WeakKeyDictionary()


def transducer(ranks: Broadcast, **bounds: int) -> Transducer:
    """The transducer of a rank file, compiled once in each Python process; ``bounds`` as for the class.

    It goes with the broadcast, which a process drops when its next task does not use it. Spark gives the same
    processes to later steps, which would otherwise have less memory by the size of the transducer.
    """
    known = _COMPILED.get(ranks)
    if known is None or known[0] != bounds:
        known = _COMPILED[ranks] = bounds, Transducer(ranks.value, **bounds)
    return known[1]


def load_ranks(spark: SparkSession, folder: str | None = None, name: str = MULTILINGUAL_RANKS) -> Broadcast:
    """Send a rank file (under 1 MB) to the executors; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as ranks:
        return spark.sparkContext.broadcast(ranks.read())


def token_ids(text: Column, ranks: Broadcast) -> Column:
    """Token ids of ``text`` as ``array<int>``; NULL counts as an empty text."""
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pd.Series) -> pd.Series:
        encode = transducer(ranks).packed_ids
        return pd.Series([np.frombuffer(encode(t or ""), "int32") for t in texts], dtype=object)

    return ids(text)


def decoded_text(ids: Column, ranks: Broadcast) -> Column:
    """Text of an ``array<int>`` of token ids; NULL gives an empty text."""
    @F.pandas_udf(T.StringType())
    def text(rows: pd.Series) -> pd.Series:
        coder = transducer(ranks)
        return pd.Series(["".join(coder.decode_text([] if r is None else list(r))) for r in rows], dtype=object)

    return text(ids)


def round_trip(text: Column, ranks: Broadcast) -> Column:
    """Encode, decode again, and give the token count with digests of the ids and of the decoded bytes."""
    @F.pandas_udf(ROUND_TRIP)
    def digests(texts: pd.Series) -> pd.DataFrame:
        coder = transducer(ranks)
        rows = []
        for t in texts:
            ids = np.frombuffer(coder.packed_ids(t or ""), "uint32")
            back = hashlib.sha256()
            for part in coder.decode_text(ids.tolist()):
                back.update(part.encode())
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), back.hexdigest()))
        return pd.DataFrame(rows, columns=ROUND_TRIP.names)

    return digests(text)


def tokenised(documents: DataFrame, ranks: Broadcast) -> DataFrame:
    """``documents`` with ``token_ids`` and ``n_tokens`` in place of the text, and whether decoding gives it back.

    Encoding takes far longer than moving rows, so texts go to Python some at a time and not in
    Arrow batches, whose texts and ids would fill the memory that Python shares with the executor.
    """
    @F.udf("token_ids array<int>, decodes boolean", useArrow=False)
    def encoded(text: str | None) -> tuple[list[int], bool]:
        coder, text = transducer(ranks, **SMALL), text or ""
        ids = coder.encode(text)
        return ids, "".join(coder.decode_text(ids)) == text

    others = [c for c in documents.columns if c not in ("text", "token_ids", "n_tokens", "decodes")]
    rows = documents.select(*others, encoded("text").alias("_encoded")).select(*others, "_encoded.*")
    return rows.withColumn("n_tokens", F.size("token_ids"))


def byte_bpe_round_trip(documents: DataFrame, ranks: Broadcast) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every whole text.

    ``ids_sha256`` digests the ids as little-endian unsigned 32-bit integers. A NULL
    text counts as empty (no tokens); repeated rows are kept; other columns are ignored.
    """
    return documents.select("doc_id", round_trip(F.col("text"), ranks).alias("_r")).select("doc_id", "_r.*")


def byte_bpe_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents under the multilingual vocabulary."""
    return byte_bpe_round_trip(table(spark, base_dir, "documents", "doc_id", "text"), load_ranks(spark))
