"""Fingerprints that tell how much of a text stands in another in the same order.

A text is a set of word pairs, each numbered by its occurrence, so repeats count. Hashes deal the
pairs into bins; the two smallest of a bin, put back in text order and hashed as one tuple, give one
component of the fingerprint. A bin with a single pair borrows the smallest of the next bin that has
any, as one pair alone has no order. Two texts share a component only if they share those pairs in that
order, which inserted, deleted and moved passages undo in proportion to their length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oblivio.llm.quality_rules import SPACE, let

BIN_BITS = 6
TUPLE = 2
# Bits of a packed number that hold a pair's position; the texts a cell can hold have fewer words.
PLACE_BITS = 26


def _numbered(pairs: Column) -> Column:
    """Hash and position of each pair, packed, the hash now covering its occurrence number."""
    place = (1 << PLACE_BITS) - 1
    packed = F.sort_array(F.transform(pairs, lambda h, i: F.shiftleft(
        F.shiftrightunsigned(h, PLACE_BITS), PLACE_BITS).bitwiseOR(i.bitwiseAND(F.lit(place)))))

    def number(found: Column) -> Column:
        kind = lambda v: F.shiftright(v, PLACE_BITS)

        def renamed(v: Column, i: Column) -> Column:
            # Equal pairs are neighbours. Most have few before them; else a binary search counts.
            equal = lambda back: kind(F.get(found, i - back)) == kind(v)
            powers = F.array(*[F.lit(1 << b) for b in reversed(range(PLACE_BITS))])
            many = F.aggregate(powers, F.lit(0), lambda n, p: F.when(equal(n + p), n + p).otherwise(n))
            earlier = F.when(equal(1), F.when(equal(2), F.when(equal(3), many).otherwise(2))
                             .otherwise(1)).otherwise(0)
            return F.shiftleft(F.shiftrightunsigned(F.xxhash64(kind(v), earlier), PLACE_BITS + 1),
                               PLACE_BITS).bitwiseOR(v.bitwiseAND(F.lit(place)))
        return F.transform(found, renamed)
    return let(packed, number)


def _components(numbered: Column) -> Column:
    """The tuple hash of each bin that has pairs, in bin order."""
    bin_of = lambda v: F.shiftright(v, 63 - BIN_BITS)
    turned = lambda v: F.shiftleft(v.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)), 63 - PLACE_BITS).bitwiseOR(
        F.shiftright(v, PLACE_BITS))

    def tuples(found: Column) -> Column:
        first = F.filter(F.transform(found, lambda v, i: F.when(
            (i == 0) | (bin_of(v) != bin_of(F.get(found, i - 1))), i)), lambda i: i.isNotNull())

        def one(i: Column) -> Column:
            # After the last bin comes the first.
            least = F.array(F.get(found, i), F.coalesce(F.get(found, i + 1), F.get(found, F.lit(0))))
            names = F.transform(F.sort_array(F.transform(least, turned)),
                                lambda v: v.bitwiseAND(F.lit((1 << (63 - PLACE_BITS)) - 1)))
            return F.xxhash64(names, bin_of(F.get(found, i)))
        return F.transform(first, one)
    return let(F.sort_array(numbered), tuples)


def sketch(text: Column | str) -> Column:
    """The components of a text's fingerprint, at most one per bin.

    Words are compared as they stand, white space doesn't count. A text of one word is one pair of
    that word and nothing; NULL, empty and blank texts have no components.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    pairs = let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.least(F.size(w), F.lit(1)))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1))))
    return let(_numbered(pairs), _components)


def fingerprint(components: Column | str) -> Column:
    """A sketch as text: eight hexadecimal digits per component."""
    parts = F.col(components) if isinstance(components, str) else components
    return F.lower(F.array_join(F.transform(
        parts, lambda c: F.lpad(F.hex(c.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def likeness(left: Column | str, right: Column | str) -> Column:
    """0 to 1: the estimated share of word pairs that two sketched texts have in common in the
    same order; 1 for equal texts, also for two empty ones."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (left, right))
    most = F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / F.greatest(most, F.lit(1))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.pow(shared, F.lit(1.0 / TUPLE)))
