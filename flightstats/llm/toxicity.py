"""Toxic texts by a learnt lexicon that also catches misspelled terms.

The lexicon holds words and word beginnings that labelled toxic texts use in
many different contexts and clean ones do not.  It is stored as a trie; a
Levenshtein automaton for one edit walks it together with each word, so a
misspelled term is found without listing its spellings.  Each hit counts by
its window: between quotation marks or after a reporting verb it is taken as
quoted, not as abuse.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.text import held_out, labelled_sample, load_documents
from flightstats.sources.tables import load_table

PER_CLASS = 4000
REJECT = 0.3
SHORTEST, LONGEST_STEM = 4, 8
EXACT = 3  # letters of terms that are too short to be looked for in other spellings
WINDOW = 5
QUOTED, MISSPELLED = 0.12, 0.5  # share of a hit's weight that is left
WORDS = re.compile(r"[^\W_]+")
MARKS = re.compile("[\"“”„«»]")
REPORTING = frozenset("said says wrote writes called calls quoted quotes word term insult".split())
END, STEM = "", "*"


def build_trie(terms: dict[str, float]) -> dict:
    """Nested dictionaries by letter; a term's weight lies under END, that of a beginning under STEM.

    A beginning is spelled with a final ``*``.
    """
    trie: dict = {}
    for term, weight in terms.items():
        node = trie
        for letter in term.rstrip(STEM):
            node = node.setdefault(letter, {})
        node[STEM if term.endswith(STEM) else END] = weight
    return trie


def exact_weight(trie: dict, word: str) -> float:
    """Weight of the longest entry that is the word or its beginning, else 0."""
    best, node = 0.0, trie
    for letter in word:
        node = node.get(letter)
        if node is None:
            return best
        best = node.get(STEM, best)
    return node.get(END, best)


def fuzzy_weight(trie: dict, word: str) -> float:
    """Highest weight of a whole term within one edit (change, insertion, loss or swap of letters).

    States are (trie node, letters read, edits left): the product of the
    trie with the word's Levenshtein automaton.
    """
    best, states, n = 0.0, [(trie, 0, 1)], len(word)
    while states:
        node, at, edits = states.pop()
        if END in node and n - at <= edits and node[END] > best:
            best = node[END]
        if at < n and (same := node.get(word[at])) is not None:
            states.append((same, at + 1, edits))
        if edits:
            if at < n:
                states.append((node, at + 1, 0))
            for letter, child in node.items():
                if letter and letter != STEM:
                    states.append((child, at, 0))
                    if at < n and letter != word[at]:
                        states.append((child, at + 1, 0))
            if at + 1 < n and (swapped := node.get(word[at + 1], {}).get(word[at])) is not None:
                states.append((swapped, at + 2, 0))
    return best


def _whole(word: str) -> list[str]:
    return [word]


def _beginnings(word: str) -> list[str]:
    return [word[:n] + STEM for n in range(SHORTEST, min(len(word), LONGEST_STEM) + 1)]


def _contexts(texts: list[str], parts, skip=(), wanted=None) -> dict[str, int]:
    """Number of different preceding words of each part of a word; copies of a text add nothing.

    Words in ``skip`` are left out.  A part counts only if as many different
    words as it can stand for (one, or three for a beginning) have it.
    """
    seen: dict[str, int | set[int]] = {}  # most parts have one context, which needs no set
    words_of: dict[str, tuple[str, ...]] = {}
    for text in set(texts):
        words = WORDS.findall(text.lower())
        for before, word in zip(["", *words], words):
            if len(word) >= EXACT and word not in skip:
                context = hash(before)
                for part in parts(word):
                    if wanted is not None and part not in wanted:
                        continue
                    known = seen.get(part)
                    if known is None:
                        seen[part] = context
                    elif isinstance(known, set):
                        known.add(context)
                    elif known != context:
                        seen[part] = {known, context}
                    if wanted is None and part.endswith(STEM):
                        own = words_of.get(part, ())
                        if len(own) < 3 and word not in own:
                            words_of[part] = (*own, word)
    return {part: len(befores) if isinstance(befores, set) else 1 for part, befores in seen.items()
            if wanted is not None or not part.endswith(STEM) or len(words_of[part]) == 3}


@dataclass
class ToxicityModel:
    """A lexicon trie, the near spellings that clean texts use, and terms of three letters."""

    trie: dict
    innocent: frozenset = frozenset()
    short: dict = field(default_factory=dict)
    remembered: dict = field(default_factory=dict, repr=False)

    def word_weight(self, word: str) -> float:
        weight = self.remembered.get(word)
        if weight is None:
            weight = self.short.get(word) or exact_weight(self.trie, word)
            if not weight and len(word) >= SHORTEST and word not in self.innocent:
                weight = MISSPELLED * fuzzy_weight(self.trie, word)
            if len(self.remembered) >= 300_000:
                self.remembered.clear()
            if len(word) <= 64:
                self.remembered[word] = weight
        return weight

    def score(self, text: str | None) -> float:
        """Chance that at least one hit is abuse; 0 for texts without hits."""
        text = (text or "").lower()
        words = WORDS.findall(text)
        hits = {w: weight for w in set(words) if (weight := self.word_weight(w))}
        if not hits:
            return 0.0
        clean, found = 0.0, [m for m in WORDS.finditer(text)]
        for n, match in enumerate(found):
            if weight := hits.get(match[0]):
                before = found[max(0, n - WINDOW):n]
                left = text[before[0].start() if before else 0:match.start()]
                right = text[match.end():found[min(n + WINDOW, len(found) - 1)].end()]
                quoted = len(MARKS.findall(left)) % 2 and MARKS.search(right) or any(w[0] in REPORTING for w in before)
                clean += math.log1p(-min(0.999, weight * (QUOTED if quoted else 1)))
        return 1 - math.exp(clean)


def fit(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Learn a lexicon from labelled texts.

    A term needs so many toxic contexts that, were toxic texts no different,
    less than one term in the whole sample would have them by chance.
    """
    toxic, clean = ([t for t, label in sample if label == v] for v in (1, 0))
    if not toxic or not clean:
        return ToxicityModel({})
    size = [sum(map(len, set(texts))) + 1 for texts in (toxic, clean)]
    share = size[0] / sum(size)
    terms: dict[str, float] = {}
    for parts in (_whole, _beginnings):  # beginnings only from words that are not terms themselves
        contexts = _contexts(toxic, parts, skip=dict(terms))
        least = max(3, math.ceil(math.log(len(contexts) + 1) / -math.log(share)))
        contexts = {part: n for part, n in contexts.items() if n >= least}
        usual = _contexts(clean, parts, wanted=contexts)
        for part, n in contexts.items():
            weight = n / (n + 1 + 20 * usual.get(part, 0) * share / (1 - share))
            if weight >= 0.8:
                terms[part] = weight
    short = {term: weight for term, weight in terms.items() if len(term) == EXACT}
    trie = build_trie({term: weight for term, weight in terms.items() if term not in short})
    plain = {w for t in clean for w in WORDS.findall(t.lower()) if len(w) >= SHORTEST}
    return ToxicityModel(trie, frozenset(w for w in plain if fuzzy_weight(trie, w)), short)


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents outside the held-out quarter (crc32 of the id)."""
    return fit(labelled_sample(docs, labels, "toxic", ~held_out("doc_id", 4, 2), PER_CLASS))


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's chance of being toxic; null and empty texts get 0."""
    docs = load_documents(spark, source)
    model = fit_on_labels(docs, load_table(spark, source, "labels"))
    scored = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT).cast("int"))
