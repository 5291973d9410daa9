"""Score texts for abuse by a lexicon that tolerates misspelling and reads the context.

The lexicon starts from a short list of insults and grows by words and word
stems (for languages that inflect) that labelled toxic texts use and other texts
don't.  Each word of a text is matched against the lexicon's trie with one edit
allowed (a letter too many, missing, wrong or swapped).  Every hit counts by how
surely its term, or a misspelled term, marked toxic texts in the labelled rows,
and less if the words around it quote or report it rather than use it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.flat import small_batches
from aerolake.shipping import ship_aerolake
from aerolake.storage import stored

#: Insults to start from; labelled rows add more and set their weights.
INSULTS = (
    "bastard clown coward cretin degenerate disgusting dumbass filth freak idiot imbecile jerk loser lunatic maggot "
    "moron parasite pathetic pig scum scumbag stupid trash vermin worthless"
).split()
#: Words near a hit that report speech or talk about the word itself.
REPORTING = frozenset("said says wrote writes called calls quote quoted quotes word term insult so-called alleged reported claims".split())
#: Words near a hit that aim it at somebody.
AIMING = frozenset("you your you're youre yourself u ur".split())
QUOTES = frozenset("\"“”„«»‘’")
WORD = re.compile(r"[^\W\d_]+")
CONTEXT_WORDS = 5  # on either side of a hit
STEM_LETTERS = (4, 5, 6, 7, 8)


class Trie:
    """Lexicon terms, matched exactly or, from five letters on, with one edit; `stem*` matches what starts so."""

    def __init__(self, terms: list[str]):
        self.stems = frozenset(t[:-1] for t in terms if t.endswith("*"))
        terms = [t for t in terms if not t.endswith("*")]
        self.terms = frozenset(terms)
        self.root: dict = {}
        self.heads: set[str] = set()
        self.tails: set[str] = set()
        for term in terms:
            if len(term) >= 5:
                node = self.root
                for letter in term:
                    node = node.setdefault(letter, {})
                node[""] = term
                half = (len(term) - 1) // 2  # one edit leaves the first or the last letters as they are
                self.heads.add(term[:half])
                self.tails.add(term[-half:])
        self.halves = sorted({len(x) for x in self.heads | self.tails})
        self.longest = max(map(len, terms), default=0) + 1

    def match(self, word: str) -> str | None:
        """The term that the word is or misspells."""
        if word in self.terms:
            return word
        for n in STEM_LETTERS:
            if word[:n] in self.stems:
                return word[:n] + "*"
        if not 4 <= len(word) <= self.longest:
            return None
        if not any(word[:n] in self.heads or word[-n:] in self.tails for n in self.halves):
            return None
        return self._walk(self.root, word, list(range(len(word) + 1)), None, "")

    def _walk(self, node: dict, word: str, row: list[int], above: list[int] | None, last: str) -> str | None:
        """Follow the trie with the automaton that accepts the word's one-edit neighbours.

        `row` is the automaton's state: the edits so far for each prefix of the
        word.  A branch ends where all of them exceed one.
        """
        if node.get("") and row[-1] <= 1:
            return node[""]
        for letter, below in node.items():
            if letter:
                new = [row[0] + 1]
                for k, own in enumerate(word, 1):
                    edits = min(new[k - 1] + 1, row[k] + 1, row[k - 1] + (own != letter))
                    if above and k > 1 and own == last and word[k - 2] == letter:
                        edits = min(edits, above[k - 2] + 1)
                    new.append(edits)
                if min(new) <= 1 and (found := self._walk(below, word, new, row, letter)):
                    return found
        return None


#: Words remembered in each Python process, about 70 MB.
MAX_SEEN = 500_000


@dataclass
class ToxicityModel:
    weights: dict[str, float]  # how surely a term marks a toxic text
    misspelled: float = 0.5  # the same for a word one edit from a term
    ordinary: frozenset[str] = frozenset()  # words that only look like misspelled terms
    base: float = 0.05  # the share of toxic texts among those without a hit
    _trie: Trie | None = field(default=None, repr=False)
    _seen: dict[str, str | None] = field(default_factory=dict, repr=False)

    def term(self, word: str) -> str | None:
        if self._trie is None:
            self._trie = Trie(list(self.weights))
        if len(self._seen) >= MAX_SEEN:
            self._seen.clear()
        found = self._seen[word] = None if word in self.ordinary else self._trie.match(word)
        return found

    def hits(self, text: str) -> list[tuple[int, int, str, float]]:
        """Start, end, term and certainty of each hit."""
        lower, seen = text.lower(), self._seen
        words = set(WORD.findall(lower))
        found = {w: t for w in words if (t := seen[w] if w in seen else self.term(w))}
        if not found:
            return []
        spans, out = list(WORD.finditer(lower)), []
        for k, at in enumerate(spans):
            if term := found.get(at[0]):
                certainty = self.weights[term] * (1 if term == at[0] or term[-1] == "*" else self.misspelled)
                near = [x[0] for x in spans[max(0, k - CONTEXT_WORDS) : k + CONTEXT_WORDS + 1]]
                quoted = lower[max(0, at.start() - 1) : at.start()] in QUOTES and at.start() > 0
                if (quoted or not REPORTING.isdisjoint(near)) and AIMING.isdisjoint(near):
                    certainty *= 0.3
                out.append((at.start(), at.end(), term, certainty))
        return out

    def score(self, hits: list[tuple[int, int, str, float]]) -> float:
        """Chance that at least one hit is meant, or the base rate without any."""
        return 1 - (1 - self.base) * float(np.prod([1 - certainty for _, _, _, certainty in hits]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, most_terms: int = 500) -> ToxicityModel:
    """Learn terms and their weights from `doc_id, text` and `doc_id, toxic`.

    At most `sample_rows` labels count, chosen by a hash of their ids.  Words
    and stems that almost only toxic texts have are candidates; of these, up to
    `most_terms` are taken one by one, each for marking most toxic texts that
    none before it marks.  Rows with a null are passed over; copies of a text count
    once, as toxic if at least half of their labels say so; without rows the
    starting list stands with its usual weights.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic is not null")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id")
    rows = rows.groupBy("text").agg(F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    words = F.filter(words, lambda w: F.length(w).between(3, 30))
    stems = [F.transform(F.filter(words, _has_letters(n)), _stem(n)) for n in STEM_LETTERS]
    used = stored(rows.select("doc_id", "toxic", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term")), "toxic-terms")

    counts = used.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    p, n, z = F.col("toxic") / F.col("n"), F.col("n"), 2.0
    surely = (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)  # Wilson's lower bound
    counts = stored(counts.select("term", "toxic", "n", surely.alias("surely")), "toxic-counts")
    weigh = lambda r: (r["toxic"] + 2 * 0.8) / (r["n"] + 2)
    weights = {t: 0.8 for t in INSULTS} | {r["term"]: weigh(r) for r in counts.where(F.col("term").isin(INSULTS)).collect()}

    strong = counts.where("surely > 0.6").orderBy(F.desc("toxic"), "term").limit(10 * most_terms)
    marked = used.where("toxic = 1").join(F.broadcast(strong.select("term", "n")), "term").groupBy("term", "n").agg(F.collect_set("doc_id").alias("docs"))
    open_terms = {r["term"]: (set(r["docs"]), weigh({"toxic": len(r["docs"]), "n": r["n"]})) for r in marked.collect()}
    taken: set = set().union(*(open_terms[t][0] for t in INSULTS if t in open_terms))
    for _ in range(most_terms):
        best = max(open_terms, key=lambda t: (len(open_terms[t][0] - taken), open_terms[t][1], t), default=None)
        if best is None or len(open_terms[best][0] - taken) < 3:
            break
        found, weights[best] = open_terms.pop(best)
        taken |= found

    terms = F.array(*[F.lit(t) for t in sorted(weights) if len(t) >= 5 and t[-1] != "*"])
    alike = ~F.col("term").endswith("*") & ~F.col("term").isin(list(weights)) & F.exists(terms, lambda t: F.levenshtein("term", t, 1) == 1)
    near = counts.where(alike).select("term", "toxic", "n").collect()  # few strings lie one edit from a term
    ordinary = frozenset(r["term"] for r in near if r["n"] >= 3 and r["toxic"] < r["n"] / 2)
    rare = [r for r in near if r["term"] not in ordinary]
    misspelled = (1 + sum(r["toxic"] for r in rare)) / (2 + sum(r["n"] for r in rare))
    return ToxicityModel(weights, misspelled, ordinary)


def _has_letters(n: int):
    return lambda word: F.length(word) >= n


def _stem(n: int):
    return lambda word: F.concat(F.substring(word, 1, n), F.lit("*"))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `hits` to rows that have a `text`; a null text scores as an empty one.

    Columns with one of the new names, in capitals or not, are replaced.
    """
    ship_aerolake(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c.lower() not in ("score", "hits")]
    schema = docs.select(*own).schema.add("score", "double").add("hits", "integer")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in small_batches(batches):
            found = [known.hits(t or "") for t in batch.column("text").to_pylist()]
            columns = [*batch.select(own).columns, pa.array(map(known.score, found), pa.float64()), pa.array([len(x) for x in found], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*own, "score", "hits"])

    return docs.select(*own).mapInArrow(judge, schema)
