"""Document fingerprints from closed syncmers.

A window of 16 bytes of the text's UTF-8 form is an anchor when, of the 13-byte
substrings inside it, one of minimal hash starts at its first or last place. That
depends on the window alone, never on its context: an edit changes only the
anchors that overlap it, and equal passages keep equal anchors wherever they
stand, so anchors can be matched by position.

A fingerprint deals the anchors into 64 slots by hash and keeps the smallest of
each slot; two fingerprints agree in about the share of slots that equals the
share of anchors that their texts have in common.

Defined results: a null text counts as empty. Any four neighbouring windows hold an
anchor; a text with fewer has one anchor, the whole text. So equal texts always have
equal fingerprints and two empty texts are alike. Rows that share all keys are one
document with the anchors of all of them. Everything is built from SQL functions, and
each anchor is found inside generated code, without arrays of windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a window, inner substrings in it, slots of a fingerprint, and bits kept of an anchor's hash.
WINDOW, SPAN, SLOTS, BITS = 16, 4, 64, 40


def anchors(df: DataFrame, text: str) -> DataFrame:
    """One row for each anchor of each row's text, with ``position`` (in bytes, from 1) and ``anchor`` (its hash).

    The text column is replaced by these two; other columns are repeated.
    """
    inner = WINDOW - SPAN + 1
    raw, last = F.col("_raw"), F.octet_length("_raw") - WINDOW + 1
    short = last < SPAN
    hashed = [F.xxhash64(F.substring(raw, F.col("position") + i, F.lit(inner))) for i in range(SPAN)]
    at_edge = F.least(hashed[0], hashed[-1]) <= F.least(*hashed[1:-1])
    return (
        df.withColumn("_raw", F.coalesce(F.col(text), F.lit("")).cast("binary"))
        .drop(text)
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.when(short, 1).otherwise(last))))
        .filter(short | at_edge)
        .withColumn("anchor", F.xxhash64(F.when(short, raw).otherwise(F.substring(raw, F.col("position"), F.lit(WINDOW)))))
        .drop("_raw")
    )


def fingerprints(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``sketch``: for each key the smallest anchor of every slot, as ascending numbers."""
    found = anchors(df.select(*keys, text), text)
    slot = F.pmod("anchor", F.lit(SLOTS))
    least = found.groupBy(*keys, slot.alias("_slot")).agg(F.min(F.shiftrightunsigned("anchor", 64 - BITS)).alias("_least"))
    value = F.shiftleft("_slot", BITS) + F.col("_least")
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias("sketch"))


def printed(sketch: Column) -> Column:
    """A sketch as text: twelve hexadecimal digits for each slot in use, two of them its number."""
    return F.array_join(F.transform(sketch, lambda v: F.lpad(F.lower(F.hex(v)), 12, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors, from 0 to 1: slots that agree, of those that either text uses."""
    slots = [F.transform(x, lambda v: F.shiftright(v, BITS)) for x in (a, b)]
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(*slots))
