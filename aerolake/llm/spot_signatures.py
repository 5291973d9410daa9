"""Fingerprint texts by the words that follow very common ones.

Articles, pronouns and the like stand all through running text but hardly in
menus, tables or lists of links.  Each of them anchors a signature: the next
three words that are not common themselves.  A few runs of words chosen by their
hash join them in every text, for those that are short or have hardly any
anchors.  The set of a text's signatures is its fingerprint; two copies of a
story keep most of it, however their surroundings differ.  All of it is SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by can der das dem den des die do du e ein eine el en est et for from ist in is it la las le les los "
    "mit no of on or para pas por que qui said say sich sur that the there this to un una und une von was were with y zu"
).split()
CHAIN = 3  # words in a signature
PLAIN = 32  # runs without an anchor in each text
MARK = "\u0001"


def spot_signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text, as 32-bit numbers in longs.

    They are the anchored ones and the PLAIN smallest of all runs of as many
    words, the first of which begin with marks before the text.  The rule is the
    same for all texts, so a small edit never changes the kind of signatures.  A
    text without words has one signature; a null text counts as empty.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.regexp_replace(F.regexp_replace(words, rf" (?:{'|'.join(ANCHORS)})(?= )", MARK), f"{MARK}+", MARK)
    chains = F.regexp_extract_all(marked, F.lit(f"{MARK}(?=((?: [^ {MARK}]+{MARK}?){{{CHAIN}}}))"), F.lit(1))
    number = lambda chain: F.xxhash64(chain).bitwiseAND(F.lit(0xFFFFFFFF))
    found = F.transform(chains, lambda c: number(F.replace(c, F.lit(MARK), F.lit(""))))
    padded = F.concat(F.lit(f" {MARK}" * (CHAIN - 1) + " "), F.ltrim(words))
    runs = F.regexp_extract_all(padded, F.lit(" (?=((?:[^ ]+ ){%d}))" % CHAIN), F.lit(1))
    plain = F.slice(F.array_sort(F.array_distinct(F.transform(runs, lambda c: number(F.concat(F.lit(" "), F.trim(c)))))), 1, PLAIN)
    every = F.array_sort(F.array_union(found, plain))
    # Bound to a name by transform: written twice, all of it would be computed twice.
    return F.get(F.transform(F.array(every), lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(number(F.lit(""))))), F.lit(0))


def fingerprint(signatures: Column) -> Column:
    """Signatures as text: eight hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Shared signatures as a part of all (Jaccard), from 0 to 1.

    With `least`, pairs whose numbers of signatures differ too much to reach it
    get 0 without a comparison.
    """
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(smaller < larger * least, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))
