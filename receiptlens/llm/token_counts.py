"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree: its leaves are runs of pre-tokens with their
length in code points and their token count, its inner nodes hold the sums. An edit
finds the leaves it touches by walking down the tree, cuts and encodes the text from
the last safe leaf border before the edit until the cuts meet an old leaf border
again, stores the new counts in the touched leaves and updates the sums above them.
The counts equal those of encoding the edited text from the start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.llm.bpe import Transducer

LEAF_CHARS = 128
MAX_PIECES = 250_000  # whole words are looked up first, so few pieces need keeping
CONTEXT = 3  # the split pattern looks at most this far beyond the start of a piece

TREE = T.StructType([
    T.StructField("chars", T.ArrayType(T.LongType())),
    T.StructField("tokens", T.ArrayType(T.LongType())),
])
EDITS = "array<struct<start:bigint,removed:bigint,inserted:string>>"
COUNTS = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("edited_n_tokens", T.LongType()),
    T.StructField("edited_n_chars", T.LongType()),
    T.StructField("reencoded_chars", T.LongType()),
])


class TokenCounter:
    """Token counts of pieces and of whole words, looked up after their first encoding.

    ``max_words`` bounds the memory of the looked-up words; a full table is emptied and filled again.
    """

    def __init__(self, coder: Transducer, max_words: int = 400_000) -> None:
        self.coder, self.max_words = coder, max_words
        self.after_space: dict[str, int] = {}

    def of_piece(self, piece: str) -> int:
        known = self.after_space.get(piece[1:]) if piece[0] == " " else None
        if known is None:
            known = len(self.coder.encode_piece(piece.encode()))
            if piece[0] == " ":
                self._keep(piece[1:], known)
        return known

    def _keep(self, word: str, tokens: int) -> None:
        if len(word) <= 64:
            if len(self.after_space) >= self.max_words:
                self.after_space.clear()
            self.after_space[word] = tokens

    def leaves(self, text: str) -> Iterator[tuple[int, int]]:
        """Length and token count of consecutive runs of pieces.

        A run ends at a piece border after a character that is not white space, where
        the pieces before it no longer depend on what follows at a distance.
        """
        length = count = 0
        known, space = self.after_space.get, ""
        for word in self.coder.words(text):
            tokens = known(word) if space else None
            if tokens is not None:
                length += len(word) + 1
                count += tokens
                if length >= LEAF_CHARS and not word[-1:].isspace():
                    yield length, count
                    length = count = 0
                continue
            tokens = 0
            for piece in self.coder.split(space + word):
                found = self.of_piece(piece)
                tokens += found
                length += len(piece)
                count += found
                if length >= LEAF_CHARS and not piece[-1].isspace():
                    yield length, count
                    length = count = 0
            if space:
                self._keep(word, tokens)
            space = " "
        if length:
            yield length, count


class CountTree:
    """A binary tree in two lists: node ``i`` has children ``2i`` and ``2i + 1``; leaves are the last half."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        self.width = len(chars) // 2

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> CountTree:
        leaves = list(counter.leaves(text))
        width = 1 << max(0, len(leaves) - 1).bit_length()
        empty = [0] * (width - len(leaves))
        chars = [0] * width + [length for length, _ in leaves] + empty
        tokens = [0] * width + [count for _, count in leaves] + empty
        for i in range(width - 1, 0, -1):
            chars[i] = chars[2 * i] + chars[2 * i + 1]
            tokens[i] = tokens[2 * i] + tokens[2 * i + 1]
        return cls(chars, tokens)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the code point at ``position`` (or the last), and where that leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Store a leaf's counts and update the sums of the nodes above it."""
        more_chars, more_tokens = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2


def apply_edit(text: str, tree: CountTree, edit: tuple[int, int, str], counter: TokenCounter) -> tuple[str, int]:
    """Replace ``removed`` code points at ``start`` by ``inserted``; the new text and the code points encoded again.

    Positions outside the text are moved to its nearest end.
    """
    start, removed, inserted = edit
    start = min(max(start, 0), len(text))
    end = min(start + max(removed, 0), len(text))
    edited = text[:start] + inserted + text[end:]
    shift = len(edited) - len(text)
    first, begin = tree.leaf_at(max(0, start - CONTEXT))
    last, last_begin = tree.leaf_at(end)
    old_end = last_begin + tree.chars[last]
    position, count, settled_end = begin, 0, end + shift
    for match in counter.coder.split_iter(edited, begin):
        while old_end + shift < position or old_end + shift < settled_end:
            last += 1
            if last >= 2 * tree.width:
                old_end = len(text)
                break
            old_end += tree.chars[last]
        if position == old_end + shift and position >= settled_end and position > begin:
            break
        count += counter.of_piece(match.group())
        position = match.end()
    last = min(last, 2 * tree.width - 1)
    if position == len(edited):
        last = 2 * tree.width - 1
    for leaf in range(first + 1, last + 1):
        if tree.chars[leaf]:
            tree.put(leaf, 0, 0)
    tree.put(first, position - begin, count)
    return edited, position - begin


_COUNTERS: dict[bytes, TokenCounter] = {}


def token_counter(ranks: Broadcast) -> TokenCounter:
    """The counter of a rank file, made once in each Python process."""
    if ranks.value not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[ranks.value] = TokenCounter(Transducer(ranks.value, max_pieces=MAX_PIECES))
    return _COUNTERS[ranks.value]


def count_trees(text: Column, ranks: Broadcast) -> Column:
    """The segment tree of each text as two arrays of sums, ready to be stored with its document."""
    @F.pandas_udf(TREE)
    def trees(texts: pd.Series) -> pd.DataFrame:
        counter = token_counter(ranks)
        made = [CountTree.of(t or "", counter) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in made], "tokens": [t.tokens for t in made]})

    return trees(text)


def _counts(text: str | None, tree: CountTree, edits: Iterable[dict] | None, counter: TokenCounter) -> tuple:
    """A row of ``COUNTS``: apply ``edits`` in order and keep ``tree`` in step."""
    text, before, again = text or "", tree.tokens[1], 0
    for edit in [] if edits is None else edits:
        change = (edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "") if edit else (0, 0, "")
        text, encoded = apply_edit(text, tree, change, counter)
        again += encoded
    return before, tree.tokens[1], len(text), again


def edited_counts(text: Column, edits: Column, ranks: Broadcast, tree: Column | None = None) -> Column:
    """Counts before and after ``edits`` (``EDITS``, applied in order).

    ``tree`` is the stored tree of ``count_trees``; without it, the tree is built on the way.
    """
    @F.pandas_udf(COUNTS)
    def from_text(texts: pd.Series, changes: pd.Series) -> pd.DataFrame:
        counter = token_counter(ranks)
        rows = [_counts(t, CountTree.of(t or "", counter), todo, counter) for t, todo in zip(texts, changes, strict=True)]
        return pd.DataFrame(rows, columns=COUNTS.names)

    @F.pandas_udf(COUNTS)
    def from_tree(texts: pd.Series, changes: pd.Series, trees: pd.DataFrame) -> pd.DataFrame:
        counter = token_counter(ranks)
        kept = [CountTree(list(map(int, c)), list(map(int, n))) for c, n in zip(trees["chars"], trees["tokens"], strict=True)]
        rows = [_counts(*row, counter) for row in zip(texts, kept, changes, strict=True)]
        return pd.DataFrame(rows, columns=COUNTS.names)

    return from_text(text, edits) if tree is None else from_tree(text, edits, tree)


def edit_aware_token_counts(documents: DataFrame, ranks: Broadcast, tree: str | None = None) -> DataFrame:
    """Token counts of ``documents`` (``doc_id``, ``text``, ``edits``) before and after their edits.

    ``tree`` names the column with the stored trees of the texts, if there is one.
    ``reencoded_chars`` tells how many code points the edits made it encode again. A NULL
    text counts as empty, NULL edits as none; repeated rows are kept; other columns are ignored.
    """
    counted = edited_counts(F.col("text"), F.col("edits").cast(EDITS), ranks, F.col(tree) if tree else None)
    return documents.select("doc_id", counted.alias("_c")).select("doc_id", "_c.*")
