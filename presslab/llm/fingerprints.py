"""I-Match fingerprints: documents that share their telling words share hashes.

The lexicon keeps terms within a band of inverse document frequency: neither the words
that most texts use nor those of a handful of texts.  A document is reduced to its
distinct lexicon terms, which are sorted and hashed.  One changed term would change that
hash, so each document is hashed under several randomised lexicons instead.  Each of
them is thinned by halves, and the document is hashed under the sparsest thinning that
still holds any of its terms; that way the hashes of a short note and of a book react
alike to the same share of changes.  The fingerprint is the row of hashes, and the share
of equal hashes estimates how much two texts have in common.

A document without lexicon terms is hashed as it stands, so only equal texts match it.
A null text counts as empty.  Everything runs in Spark's own expressions; the document
frequencies are the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslab.llm.frames import settled

LEXICONS = 16
HEX_DIGITS = 8
SLOTS = 1 << 17
MAX_LONG = (1 << 63) - 1


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, text: str = "text", least_share: float = 0.002, most_share: float = 0.05) -> bytes:
    """The terms that ``least_share`` to ``most_share`` of all documents use.

    A term owns one of ``SLOTS`` bytes, which holds a check byte of its hash; where two
    terms meet, the smaller check byte stays and the other term is left out.  At most
    (mean distinct terms per document) / ``least_share`` terms qualify, however large
    the corpus, so a table of fixed size serves every executor.
    """
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = docs.count()
    chosen = counts.where((F.col("n") >= total * least_share) & (F.col("n") <= max(total * most_share, 1)))
    owners = chosen.groupBy(slot(F.col("term")).alias("slot")).agg(F.min(check_byte(F.col("term"))).alias("check"))
    table = bytearray(SLOTS)
    for owner in owners.toLocalIterator():
        table[owner["slot"]] = owner["check"]
    return bytes(table)


def slot(term: Column) -> Column:
    return F.pmod(term, F.lit(SLOTS)).cast("int")


def check_byte(term: Column) -> Column:
    """1 to 127, from other bits than the slot."""
    return (F.pmod(F.shiftright(term, 32), F.lit(127)) + 1).cast("int")


def with_fingerprint(rows: DataFrame, known: bytes, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` under the lexicon ``known``: ``LEXICONS`` hashes of ``HEX_DIGITS`` hex digits."""
    table = F.lit(known)
    known = settled(rows, _terms=F.filter(terms(F.col(text)), lambda t: F.ascii(
        F.substring(table, slot(t) + 1, F.lit(1)).cast("string")) == check_byte(t)))

    def one(k: int) -> Column:
        drawn = F.transform("_terms", lambda t: F.xxhash64(t, F.lit(k)).bitwiseAND(F.lit(MAX_LONG)))

        def sparsest(draws: Column) -> Column:
            bits = F.length(F.bin(F.array_min(draws)))
            return F.transform(F.array(bits), lambda b: F.sort_array(F.filter(draws, lambda v: F.call_function("shiftrightunsigned", v, b) == 0)))[0]

        kept = F.transform(F.array(drawn), sparsest)[0]
        whole = F.xxhash64(F.coalesce(F.col(text), F.lit("")), F.lit(k))
        value = F.when(F.size("_terms") > 0, F.xxhash64(kept)).otherwise(whole)
        return F.right(F.lpad(F.hex(value), 16, "0"), F.lit(HEX_DIGITS))

    return settled(known, **{name: F.concat(*[one(k) for k in range(LEXICONS)])}).drop("_terms")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes in two fingerprints, 0 to 1."""
    part = lambda fingerprint, k: fingerprint.substr(k * HEX_DIGITS + 1, HEX_DIGITS)
    same = sum(((part(one, k) == part(other, k)).cast("int") for k in range(LEXICONS)), F.lit(0))
    return same / F.lit(float(LEXICONS))
