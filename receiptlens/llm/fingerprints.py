"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Every paragraph (a line, long ones cut at sentence ends) is hashed to a wide vector of
bits, and a document's fingerprint is the sum of its paragraphs' vectors, lane by lane,
with a count of paragraphs beside it. Sums do not depend on order, so the same paragraphs
give the same fingerprint, and inserting or deleting a paragraph adds or subtracts its
vector without reading the rest. Lanes are packed into 60-bit words that add modulo 2^60.

Read as +1 and -1, the lanes' sums of two documents differ by about the square root of the
paragraphs in which the documents differ, which gives their likeness from fingerprints alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAGRAPH_END = r"\s*\n\s*|(?<=[.!?])\s+"
HASHES = 2
LANE_BITS = 20
LANES = 3  # in a word
MODULUS = 1 << LANE_BITS * LANES
ONES = sum(1 << LANE_BITS * lane for lane in range(LANES))


def paragraphs(text: Column) -> Column:
    """The non-empty paragraphs of a text; none if it is NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")


def _shift(value: Column, by: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, by)


def fingerprint(parts: Column) -> Column:
    """Fingerprint of an array of paragraphs as ``array<bigint>``: their number, then the packed sums."""
    def added(sums: Column, value: Column) -> Column:
        at = F.sequence(F.lit(0), F.lit(LANE_BITS - 1))
        return F.zip_with(sums, at, lambda total, i: (total + _shift(value, i).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(MODULUS - 1)))

    hashes = F.transform(parts, lambda p: F.struct(*[F.xxhash64(p, F.lit(seed)).alias(f"h{seed}") for seed in range(HASHES)]))
    zero = F.array_repeat(F.lit(0).cast("bigint"), LANE_BITS)
    start = F.struct(F.lit(0).cast("bigint").alias("n"), *[zero.alias(f"s{seed}") for seed in range(HASHES)])
    return F.aggregate(
        hashes, start,
        lambda acc, h: F.struct(
            (acc["n"] + 1).alias("n"), *[added(acc[f"s{seed}"], h[f"h{seed}"]).alias(f"s{seed}") for seed in range(HASHES)]
        ),
        lambda acc: F.concat(F.array(acc["n"]), *[acc[f"s{seed}"] for seed in range(HASHES)]),
    )


def combined(a: Column, b: Column, removed: bool = False) -> Column:
    """Fingerprint of two documents' paragraphs together, or of ``a`` without those of ``b`` if ``removed``."""
    sign = -1 if removed else 1
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(MODULUS)))


def as_text(value: Column) -> Column:
    """Fingerprint as lower-case hex, 15 digits a word."""
    return F.lower(F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def _balances(value: Column) -> Column:
    """Each lane's sum when its bits count as +1 and -1."""
    words = F.slice(value, 2, HASHES * LANE_BITS)

    def lane(number: int) -> Column:
        ones = F.lit((1 << LANE_BITS) - 1)
        return F.transform(words, lambda w: (2 * _shift(w, F.lit(LANE_BITS * number)).bitwiseAND(ones) - value[0]).cast("double"))

    return F.concat(*map(lane, range(LANES)))


def _squares(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs of two fingerprints: 1 for equal ones, about 0 for unrelated."""
    left, right = _balances(a), _balances(b)
    apart = _squares(F.zip_with(left, right, lambda x, y: x - y))
    whole = _squares(left) + _squares(right)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - F.try_divide(apart, whole)))


def version_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, with their likeness and that to another document.

    ``versions`` holds ``doc_id``, ``text``, ``edited_text`` and ``next_text``. Returns ``doc_id``,
    ``n_chars`` and ``edited_sha256`` beside ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. NULL texts count as empty; two empty texts are alike (1); repeated rows are kept.
    """
    text, edited = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "edited_text"))
    prints = versions.select(
        "doc_id", F.char_length(text).cast("bigint").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        *[fingerprint(paragraphs(F.col(c))).alias(name) for c, name in (("text", "a"), ("edited_text", "b"), ("next_text", "c"))],
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("a")).alias("fingerprint"),
        as_text(F.col("b")).alias("edited_fingerprint"),
        likeness(F.col("a"), F.col("b")).alias("near_edited"), likeness(F.col("a"), F.col("c")).alias("near_next"),
    )
