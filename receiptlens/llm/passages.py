"""Passages that repeat across documents, found with compact windows of min-hashes.

A text is read as its shingles of five words, which several functions hash. Where a stretch of a
passage's length has its least hash at a place, so have all such stretches around that place with no
smaller hash in them: they form one compact window, a node of the Cartesian tree over the hashes.
Sliding minima find the nodes that are wide enough without building the rest of the tree. The
windows of two functions are joined where they overlap, and their least hashes make a key. Stretches
that are the same share all keys, and those with four fifths of their shingles in common share one of
``BANDS`` keys in 95 of 100 cases, or more often if they are longer. A common phrase alone rarely holds both hashes.

Windows with the same key meet in order of documents. The comparison counts the shingles around
the shared place that both have in nearly the same place, and keeps stretches of a passage's length
whose shingle sets are similar enough. Each window is compared with those of earlier documents until
one matches, as different passages can share a key and earlier documents can hold only parts of a
passage. Frequent keys are dealt out in parts, each with the first document's window, which settles most;
what is left there meets the different surroundings of all parts, in blocks. A stretch repeated in a
later document is reported there.

Equal texts are collapsed first, so groups of copies cost no more than one text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.llm.storage import ROW, numbered, table, with_text
from receiptlens.session import delete_recorded, recorded_tables, stored

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
LENGTH = PASSAGE_WORDS - SHINGLE_WORDS + 1  # of a passage in shingles
AROUND = 2 * LENGTH - 1  # shingles of all passages that hold a given one
SHIFT = 3  # how many places inserted or deleted words may move a shingle
COMMON = math.ceil(2 * LENGTH * SIMILARITY / (1 + SIMILARITY))  # shingles that similar stretches share at least
BANDS = 3  # pairs of hash functions
LEADERS = 4  # windows of a key that all others are compared with first
CHARACTERS = 1 << 20  # of texts that are hashed as one
PART = 4096  # windows of a key that meet in one task
BLOCK = 512  # windows left over from such parts that are compared with as many others by one task
TILE = 128  # and by one matrix product

PROFILE = T.StructType([
    T.StructField("words", T.LongType()), T.StructField("trace", T.BinaryType()),
    T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("places", T.ArrayType(T.IntegerType())),
])
WINDOW = "key long, part long, several boolean, leads boolean, first long, place long, last long, around binary"
PIECE = "doc_id long, start_word long, end_word long, kept_doc_id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values ^ np.uint64(0x9E3779B97F4A7C15 * seed % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(32)


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every run of five words."""
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, "uint64")
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, "uint64")
    for i in range(SHINGLE_WORDS):
        total = total * np.uint64(0x100000001B3) + single[i:i + n]
    return _mixed(total, 0)


def compact_windows(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each place that holds the least hash of some stretch of ``length``, and where the first such stretch starts.

    Of equal hashes the first counts. The stretches of a place start next to each other, up to those of the next place.
    """
    n = len(hashes)
    if n < length:
        return np.zeros(0, "int64"), np.zeros(0, "int64")
    low = np.uint64(0xFFFFFF)
    least = (hashes & ~low) | (np.arange(n, dtype="uint64") & low)
    span = 1
    while 2 * span <= length:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < length:
        least = np.minimum(least[:n - length + 1], least[length - span:])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return starts + ((least[starts] & low).astype("int64") - starts & int(low)), starts


def window_keys(shingles: np.ndarray) -> np.ndarray:
    """Rows of key, place, first and last start: stretches of a passage's length that share both least hashes of a band.

    The place is that of the first of the two hashes.
    """
    rows = []
    for band in range(BANDS):
        (one, from_one), (two, from_two) = (compact_windows(_mixed(shingles, 2 * band + i), LENGTH) for i in (1, 2))
        starts = np.union1d(from_one, from_two)
        first = one[np.searchsorted(from_one, starts, "right") - 1]
        second = two[np.searchsorted(from_two, starts, "right") - 1]
        keys = _mixed(shingles[first] * np.uint64(0x100000001B3) + shingles[second], 2 * BANDS + 1 + band)
        rows.append([keys.view("int64"), first, starts, np.append(starts, len(shingles) - LENGTH + 1)[1:] - 1])
    return np.concatenate(rows, axis=1)


def _profiles(texts: list[str]) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Profiles of several texts, hashed as one; stretches that reach from one text into the next are left out."""
    words = [text.encode().lower().split() for text in texts]
    counts = np.array([len(w) for w in words])
    begins = np.cumsum(counts) - counts
    shingles = shingle_hashes(list(chain.from_iterable(words)))
    keys, places, first, last = window_keys(shingles)
    text = np.searchsorted(begins, places, "right") - 1
    inside = np.maximum(first, begins[text]) <= np.minimum(last, begins[text] + counts[text] - PASSAGE_WORDS)
    order = np.flatnonzero(inside)[np.argsort(text[inside], kind="stable")]
    keys, places, text = keys[order], (places[order] - begins[text[order]]).astype("int32"), text[order]
    cuts = np.searchsorted(text, np.arange(1, len(texts)))
    traces = np.maximum(shingles & np.uint64(0xFFFF), np.uint64(1)).astype("<u2")
    for n, begin, k, p in zip(counts.tolist(), begins.tolist(), np.split(keys, cuts), np.split(places, cuts), strict=True):
        yield n, traces[begin:begin + max(0, n - SHINGLE_WORDS + 1)].tobytes(), k, p


@F.pandas_udf(PROFILE)
def profile(texts: pd.Series) -> pd.DataFrame:
    """Word count, short shingle hashes in order, and the compact windows' keys and places."""
    rows, some, size = [], [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size > CHARACTERS:
            rows += _profiles(some)
            some, size = [], 0
    return pd.DataFrame([*rows, *(_profiles(some) if some else ())], columns=PROFILE.names)


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The short hashes around each wanted place of each text, zero beyond its ends, dealt to the parts of their key.

    Where a text repeats itself, neighbouring places with the same surroundings are one row from ``place`` to ``last``.
    The first document's first window of a key goes to all its parts.
    """
    edge = np.zeros(LENGTH - 1, "<u2")
    for batch in batches:
        if batch.empty:
            continue
        traces = [np.frombuffer(trace, "<u2") for trace in batch["trace"]]
        flat = np.concatenate([edge, *chain.from_iterable((trace, edge) for trace in traces)])
        lengths = np.array([len(trace) + len(edge) for trace in traces])
        begins = np.cumsum(lengths) - lengths
        text = np.repeat(np.arange(len(batch)), [len(k) for k in batch["keys"]])
        keys, places, lowest, parts = (np.concatenate(batch[c].tolist()).astype("int64") for c in ("keys", "places", "lowest", "parts"))
        order = np.lexsort((places, keys, text))
        text, keys, places, lowest, parts = text[order], keys[order], places[order], lowest[order], parts[order]
        first = batch["first"].to_numpy()[text]
        opens = np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])
        for low in range(0, len(keys), PART):
            rows = np.arange(low, min(low + PART, len(keys)))
            around = np.lib.stride_tricks.sliding_window_view(flat, AROUND)[begins[text[rows]] + places[rows]]
            again = ~opens[rows[1:]] & (places[rows[1:]] - places[rows[:-1]] <= LENGTH) & (around[1:] == around[:-1]).all(axis=1)
            runs = np.flatnonzero(np.concatenate([[True], ~again]))
            last = places[rows[np.append(runs[1:], len(rows)) - 1]]
            rows, around = rows[runs], around[runs]
            n, leads = parts[rows], first[rows] == lowest[rows]
            own = (_mixed((first[rows] * 31 + places[rows]).astype("uint64"), 1) % n.astype("uint64")).astype("int64")
            times = np.where(leads & opens[rows], n, 1)
            copy = np.repeat(np.arange(len(rows)), times)
            part = np.where(times[copy] > 1, np.arange(len(copy)) - np.repeat(np.cumsum(times) - times, times), own[copy])
            yield pd.DataFrame({
                "key": keys[rows][copy], "part": part, "several": n[copy] > 1, "leads": leads[copy], "first": first[rows][copy],
                "place": places[rows][copy], "last": last[copy], "around": np.array([a.tobytes() for a in around], object)[copy]})


def similar_stretches(mine: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each pair of surroundings: whether stretches are similar, and their first and last common shingle."""
    theirs = np.pad(theirs, ((0, 0), (SHIFT, SHIFT)))
    same = np.zeros(mine.shape, bool)
    for shift in range(2 * SHIFT + 1):
        same |= mine == theirs[:, shift:shift + AROUND]
    same &= mine != 0
    counts = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1)
    similar = counts[:, LENGTH:] - counts[:, :-LENGTH] >= COMMON
    first, last = similar.argmax(axis=1), LENGTH - 1 - similar[:, ::-1].argmax(axis=1)
    places = np.arange(AROUND)
    inside = same & (places >= first[:, None]) & (places < (last + LENGTH)[:, None])
    start, end = inside.argmax(axis=1) - LENGTH + 1, AROUND - inside[:, ::-1].argmax(axis=1) - LENGTH
    return similar.any(axis=1), start, end


def _arrays(around: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(around), "<u2").reshape(-1, AROUND)


def _enough_in_common(mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """For each pair, whether ``COMMON`` shingles of the one occur anywhere in the other; similar stretches need that."""
    code = np.zeros(1 << 16, "int64")
    shared = np.intersect1d(mine, theirs)
    shared = shared[shared != 0]
    code[shared] = np.arange(1, len(shared) + 1)
    width = len(shared) + 1
    counts, has = (np.bincount((code[side] + width * np.arange(len(side))[:, None]).ravel(), minlength=width * len(side))
                   .reshape(-1, width)[:, 1:].astype("float32") for side in (mine, theirs))
    return counts @ np.minimum(has, 1).T >= COMMON


def first_matches(own: np.ndarray, mine: np.ndarray, others: np.ndarray, theirs: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Row, matching document, start and end for each of ``mine`` that is similar to one of an earlier document.

    ``own`` and ``others`` are the documents of the surroundings; ``others`` ascends, and the first match counts.
    """
    for low in range(0, len(own), TILE):
        rows = np.arange(low, min(low + TILE, len(own)))
        for at in range(0, len(others), TILE):
            some, known = theirs[at:at + TILE], others[at:at + TILE]
            wanted = _enough_in_common(mine[rows], some) & (known < own[rows][:, None])
            settled = np.zeros(len(rows), bool)
            while (left := np.flatnonzero(wanted.any(axis=1) & ~settled)).size:
                partner = wanted[left].argmax(axis=1)
                found, start, end = similar_stretches(mine[rows[left]], some[partner])
                wanted[left, partner] = False
                settled[left[found]] = True
                yield from zip(rows[left[found]].tolist(), known[partner[found]].tolist(), start[found].tolist(), end[found].tolist(), strict=True)
            rows = rows[~settled]
            if not rows.size:
                break


def _whole_groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The same rows in frames that never end within a group of equal values in ``by``."""
    held = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[by].to_numpy()
        begins = int((values == values[-1]).all(axis=1).argmax())
        if begins or (held and (held[-1][by].to_numpy()[-1] != values[0]).any()):
            yield pd.concat([*held, batch.iloc[:begins]], ignore_index=True)
            held = []
        held.append(batch.iloc[begins:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _groups(rows: pd.DataFrame, by: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of equal values in ``by`` begins and ends; the rows of a group stand together."""
    values = rows[by].to_numpy()
    begins = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)]))
    return begins, np.append(begins[1:], len(rows))


def _matched_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of the unsettled windows of each pair of blocks that repeat one of the other windows there.

    Rows come by pair of blocks and document.
    """
    pair = ["key", "i", "j"]
    for rows in _whole_groups(batches, pair):
        first, place, last, unsettled = (rows[c].to_numpy() for c in ("first", "place", "last", "unsettled"))
        around = _arrays(rows["around"])
        pieces = []
        for begin, end in zip(*_groups(rows, pair), strict=True):
            mine, others = begin + np.flatnonzero(unsettled[begin:end]), begin + np.flatnonzero(~unsettled[begin:end])
            for row, kept, start, stop in first_matches(first[mine], around[mine], first[others], around[others]):
                w = mine[row]
                pieces.append((first[w], place[w] + start, last[w] + stop + SHINGLE_WORDS, kept))
        yield pd.DataFrame(pieces, columns=["doc_id", "start_word", "end_word", "kept_doc_id"])


def _matched_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of windows that repeat one of an earlier document in the same part of their key.

    Rows come by key, part and document. Of keys in several parts, windows without a match are returned too, and
    the different surroundings of the others.
    """
    for rows in _whole_groups(batches, ["key", "part"]):
        first, place, last = (rows[c].to_numpy() for c in ("first", "place", "last"))
        around = _arrays(rows["around"])
        begins, ends = _groups(rows, ["key", "part"])
        group = np.repeat(np.arange(len(begins)), ends - begins)
        settled, found = np.zeros(len(rows), bool), []

        def settle(mine: np.ndarray, kept: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
            settled[mine] = True
            found.append(pd.DataFrame({"doc_id": first[mine], "start_word": place[mine] + start,
                                       "end_word": last[mine] + end + SHINGLE_WORDS, "kept_doc_id": kept}))

        left = np.arange(len(rows))
        for turn in range(LEADERS):
            partner = begins[group[left]] + turn
            earlier = partner < left
            left, partner = left[earlier], partner[earlier]
            earlier = first[partner] < first[left]
            left, partner = left[earlier], partner[earlier]
            similar, start, end = similar_stretches(around[left], around[partner])
            settle(left[similar], first[partner[similar]], start[similar], end[similar])
            left = left[~similar]
        for g in np.unique(group[left]):
            mine, others = left[group[left] == g], slice(begins[g] + LEADERS, ends[g])
            matches = list(first_matches(first[mine], around[mine], first[others], around[others]))
            if matches:
                at, kept, start, end = map(np.array, zip(*matches, strict=True))
                settle(mine[at], kept, start, end)
        # Apart, as columns that are empty in some rows would turn ids to floats.
        yield from (frame.assign(key=None, settled=None, first=None, place=None, last=None, around=None) for frame in found)
        some = rows.assign(settled=settled | rows["leads"])[rows["several"]]
        some = some[~some["settled"] | ~some.duplicated(["key", "part", "around"])]
        yield some[["key", "settled", "first", "place", "last", "around"]].assign(doc_id=None, start_word=None, end_word=None, kept_doc_id=None)


def _pieces(windows: DataFrame) -> DataFrame:
    """Stretches around windows that repeat a passage of an earlier document with the same key."""
    compared = stored(windows.repartition("key", "part").sortWithinPartitions("key", "part", "first").mapInPandas(
        _matched_parts, f"{PIECE}, key long, settled boolean, first long, place long, last long, around binary"), "passage_matches")
    found = compared.filter("doc_id is not null").select("doc_id", "start_word", "end_word", "kept_doc_id")
    several = compared.filter("doc_id is null").select("key", "settled", "first", "place", "last", "around")

    # Every block of windows still unsettled meets every block of the different surroundings with its key.
    rest = several.filter("not settled")
    unsettled = rest.groupBy("key").agg(F.count("*").alias("n"), F.max("first").alias("latest"))
    different = stored(several.join(unsettled, "key").filter(F.col("first") < F.col("latest")).groupBy("key", "around").agg(
        F.min("first").alias("first"), F.first("n").alias("n")), "passage_surroundings")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = stored(different.groupBy("key").agg(blocks(F.first("n")).alias("mine"), blocks(F.count("*")).alias("theirs")), "passage_blocks")
    block = lambda n: F.pmod(F.xxhash64("first", "around"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    no_place = [F.lit(0).cast("bigint").alias(c) for c in ("place", "last")]
    mine = rest.join(sizes, "key").select(
        "key", block(F.col("mine")).alias("i"), every(F.col("theirs")).alias("j"), "first", "place", "last", "around", F.lit(True).alias("unsettled"))
    theirs = different.join(sizes, "key").select(
        "key", every(F.col("mine")).alias("i"), block(F.col("theirs")).alias("j"), "first", *no_place, "around", F.lit(False).alias("unsettled"))
    # As single rows, so that a Python process holds some pairs of blocks at a time.
    met = mine.unionByName(theirs).repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "first", "around")
    return found.unionByName(met.mapInPandas(_matched_blocks, PIECE))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Stretches of at least about fifty words that repeat a passage of an earlier document.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (exclusive), ``kept_doc_id`` (a document with
    a smaller id that has the passage) and ``whole``: whether the document is a copy of that one. Stretches
    of a document do not overlap. Passages repeated only within a document are left alone, and so are
    copies of shorter texts. NULL texts count as empty; rows without ``doc_id`` are passed over. Rows that
    repeat a ``doc_id`` with the same text are one document. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    known = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", text.alias("text"), F.xxhash64(text, F.sha2(text, 256)).alias("content"))
    copied = stored(known.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "passage_copies")
    originals = known.join(copied, "content", "left").filter(F.coalesce(F.col("first") == F.col("doc_id"), F.lit(True)))
    profiles: list[str] = []
    with recorded_tables(profiles):
        texts = originals.select(F.col("doc_id").alias("first"), "content", profile("text").alias("p")).select("first", "content", "p.*")
        texts = stored(texts.withColumn(ROW, F.monotonically_increasing_id()), "passage_profiles")
    keys = texts.select("first", F.explode("keys").alias("key")).groupBy("key").agg(F.min("first").alias("lowest"), F.max("first").alias("latest"), F.count("*").alias("n"))
    # Joined as a table, so that Spark can split a frequent key.
    shared = stored(keys.filter("lowest < latest").select("key", "lowest", F.ceil(F.col("n") / PART).cast("int").alias("parts")), "passage_keys")
    windows = texts.select(ROW, F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("places").alias("place"))))
    wanted = windows.join(shared, "key").groupBy(ROW).agg(F.collect_list(F.struct("key", "place", "lowest", "parts")).alias("w"))
    placed = stored(texts.select(ROW, "first", "trace").join(wanted, ROW).select(
        "first", "trace", F.col("w.key").alias("keys"), F.col("w.place").alias("places"), F.col("w.lowest").alias("lowest"), F.col("w.parts").alias("parts"),
    ), "passage_windows")
    lengths = stored(texts.filter(F.col("words") >= PASSAGE_WORDS).select("content", "words").join(copied, "content").distinct(), "passage_lengths")
    copies = known.select("doc_id", "content").join(lengths, "content").filter(F.col("doc_id") != F.col("first")).select(
        "doc_id", F.lit(0).cast("bigint").alias("start_word"), F.col("words").alias("end_word"), F.col("first").alias("kept_doc_id"), F.lit(True).alias("whole"))
    delete_recorded(documents.sparkSession, profiles)  # the largest table; the surroundings need only the shared windows
    pieces = _pieces(placed.mapInPandas(_surroundings, WINDOW))
    return merged(pieces).withColumn("whole", F.lit(False)).unionByName(copies.distinct())


def merged(pieces: DataFrame) -> DataFrame:
    """Join overlapping and touching stretches of each document; the least ``kept_doc_id`` stands for a joined one."""
    before = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(before.rowsBetween(Window.unboundedPreceding, -1))
    spans = pieces.groupBy("doc_id", "start_word", "end_word").agg(F.min("kept_doc_id").alias("kept_doc_id"))
    parted = spans.withColumn("_new", F.when(reached >= F.col("start_word"), 0).otherwise(1))
    numbered_spans = parted.withColumn("_span", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered_spans.groupBy("doc_id", "_span").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("kept_doc_id").alias("kept_doc_id")).drop("_span")


def without_words(text: str, starts: list[int], ends: list[int]) -> str:
    """A text without the given stretches of words and the white space after them."""
    places = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(zip(starts, ends, strict=True)):
        kept.append(text[at:places[start]])
        at = places[end]
    return "".join([*kept, text[at:]])


@F.pandas_udf(T.StringType())
def cut_text(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """``without_words`` for each row; rows with NULL lists stay as they are."""
    return pd.Series([t if a is None or t is None else without_words(t, list(a), list(b))
                      for t, a, b in zip(texts, starts, ends, strict=True)], dtype=object)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with every passage left only where it comes first; texts that were nothing else go.

    All columns stay, ``n_chars`` matching the new text.
    """
    rows = numbered(documents)
    found = repeated_passages(rows.select(F.col(ROW).alias("doc_id"), "text"))
    spans = found.groupBy(F.col("doc_id").alias(ROW)).agg(F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias("_cuts"))
    joined = rows.join(spans, ROW, "left")
    # Else Spark would cut each text twice, for the filter and for the result, in two Python processes a task.
    once = cut_text.asNondeterministic()
    cut = joined.withColumn("_rest", once("text", F.col("_cuts.start_word"), F.col("_cuts.end_word")))
    kept = cut.filter(F.col("_cuts").isNull() | F.col("_rest").rlike(WORD.pattern))
    return with_text(kept, "_rest").select(*documents.columns)


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of all documents that repeat those of earlier ones."""
    return repeated_passages(table(spark, base_dir, "documents", "doc_id", "text"))
