"""Toxicity scores from a weighted lexicon that is learned from labelled texts.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters, and punctuation becomes
space. One Aho-Corasick pass then finds all terms. Phrases known to be harmless
cancel the terms inside them, and the sum of weights is set against the length.

Some word beginnings also stand once in many a clean text, and only their use in
several words tells a toxic one. Such a term counts from two different words on.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField

from rowtide.llm.batches import append_columns, column
from rowtide.llm.staging import written

# Letters of other scripts that look like a Latin one.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k",
    "ν": "v", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g",
}
# Digits and signs written in place of a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a"}
FOLDED = str.maketrans({c: " " for c in string.punctuation + string.whitespace + "\xa0«»“”‘’„…–—¡¿"} | {"2": " ", "6": " "}
                       | LOOK_ALIKES | SUBSTITUTES)
# Terms that count before any label is seen, by weight, and phrases in which they are harmless.
SEED_TERMS = {" idiot": 3.0, " moron": 3.0, " scum": 3.0, " stupid": 2.0, " worthless": 2.0, " pathetic": 2.0}
SEED_EXCEPTIONS = (" trash can ", " trash bin ", " clown fish ", " stupid mistake of mine ")

TRAINING_ROWS = 3_000       # labelled rows of each class that a lexicon is learned from, at most
LEAST_GAIN = 3.0            # toxic texts that a term must explain, less those that it wrongly finds
TERM_LENGTHS = range(3, 8)
SEVERAL = "+"               # ends a term that counts from two different words on; folded texts never hold it
CUT = 0.3


def fold(text: str | None) -> str:
    """Folded words, each between single or several spaces."""
    return f" {(text or '').lower().translate(FOLDED)} "


def terms_of(text: str | None) -> set[str]:
    """Word beginnings, those of several different words once more as such, and whole words with a space behind."""
    words = set(fold(text).split())
    begun = Counter([f" {w[:n]}" for w in words for n in TERM_LENGTHS if len(w) >= n])
    return begun.keys() | {t + SEVERAL for t, n in begun.items() if n > 1} | {f" {w} " for w in words if len(w) > 2}


@dataclass
class Lexicon:
    """Weights of terms, harmless phrases, and the rate of weight to length that scores one half."""

    terms: dict[str, float] = field(default_factory=lambda: dict(SEED_TERMS))
    exceptions: tuple[str, ...] = SEED_EXCEPTIONS
    half: float = 0.5

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        written_alike = defaultdict(list)
        for term, weight in self.terms.items():
            written_alike[term.rstrip(SEVERAL)].append((term, weight))
        for letters, terms in written_alike.items():
            found.add_word(letters, (len(letters), terms))
        found.make_automaton()
        return found


def hits(matcher: ahocorasick.Automaton, folded: str) -> list[tuple[int, str, float]]:
    """(start, term, weight) of the terms that stand outside harmless phrases."""
    found, harmless = [], []
    for end, (length, terms) in matcher.iter(folded):
        start = end + 1 - length
        if terms is None:
            harmless.append((start, end + 1))
        else:
            found.extend((start, term, weight) for term, weight in terms)
    if harmless:
        found = [h for h in found if not any(a <= h[0] and h[0] + len(bare(h[1])) <= b for a, b in harmless)]
    words = defaultdict(set)
    for start, term, _ in found:
        if term.endswith(SEVERAL):
            words[term].add(word_at(folded, start))
    return [h for h in found if h[1] not in words or len(words[h[1]]) > 1] if words else found


def bare(term: str) -> str:
    """The letters of a term, with the space before them."""
    return term.rstrip(f" {SEVERAL}")


def word_at(folded: str, start: int) -> str:
    """The word behind the space at ``start``, with the spaces around it."""
    return folded[start:folded.index(" ", start + 1) + 1]


def rate(weight: float, folded: str) -> float:
    """Weight against length; long texts are forgiven less than in proportion."""
    return weight / math.sqrt(1 + len(folded.split())) if weight else 0.0


def learn_lexicon(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                  label: str = "toxic", rows: int = TRAINING_ROWS) -> Lexicon:
    """A lexicon from texts labelled 1 (toxic) or 0, joined by id.

    About ``rows`` labelled texts of each class are used at most, chosen by a
    hash of the id, which also bounds the terms that are weighed. Without both classes the lexicon is the built-in one.
    """
    known = labels.select(column(id_column).alias("__id"), column(label).cast("int").alias("toxic")).where(
        "toxic in (0, 1) and __id is not null").distinct()
    counts = dict(known.groupBy("toxic").count().collect())
    if not counts.get(1) or not counts.get(0):
        return Lexicon()
    share = {k: min(1.0, rows / n) for k, n in counts.items()}
    chance = F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(chance < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    sample = written(df.select(column(id_column).alias("__id"), column(text).alias("text")).join(
        F.broadcast(chosen), "__id").select("text", "toxic"), "labelled")     # chosen: some 2 * rows ids at most

    used = {k: max(1.0, counts[k] * share[k]) for k in (0, 1)}
    contrast = F.log((F.col("in_toxic") + 0.5) / used[1]) - F.log((F.col("in_clean") + 0.5) / used[0])
    best = sample.mapInArrow(_count_terms, "term string, in_clean long, in_toxic long").groupBy("term").agg(
        F.sum("in_clean").alias("in_clean"), F.sum("in_toxic").alias("in_toxic")).where(F.col("in_toxic") >= LEAST_GAIN).select(
        "term", contrast.alias("weight")).where("weight > 2").collect()
    weights = {r["term"]: r["weight"] for r in best}
    found = _matched(sample, Lexicon(weights, ())).where("size(terms) > 0").collect()
    learned = choose_terms(weights, [(r["toxic"], r["terms"]) for r in found])
    seeds = {t: w for t, w in SEED_TERMS.items() if not any(alike(t, term) for term in learned)}
    lexicon = Lexicon(seeds | learned)
    words = _matched(sample, lexicon).select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.max("toxic").alias("ever"), F.count(F.lit(1)).alias("n"))
    harmless = [r["word"] for r in words.where("ever = 0 and n >= 2").orderBy(F.desc("n"), "word").collect()]
    lexicon.exceptions = (*SEED_EXCEPTIONS, *harmless)
    rates = _matched(sample, lexicon).groupBy("toxic", "rate").count().collect()
    lexicon.half = best_cut([(r["rate"], r["toxic"], r["count"]) for r in rates]) * (1 - CUT) / CUT
    return lexicon


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic texts hold each term, summed over some hundred texts at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            part = batch.slice(first, 200)
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                seen[toxic].update(terms_of(text))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, "string"), *(pa.array([s[t] for t in terms], "int64") for s in seen)],
                                             names=["term", "in_clean", "in_toxic"])


def _matched(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The terms found in each labelled text, the words that hold them, and the text's rate."""
    def start():
        matcher = lexicon.matcher()

        def run(texts):
            terms, words, rates = [], [], []
            for text in texts.to_pylist():
                folded = fold(text)
                found = hits(matcher, folded)
                terms.append(sorted({t for _, t, _ in found}))
                words.append(sorted({word_at(folded, s) for s, _, _ in found}))
                rates.append(rate(sum(w for _, _, w in found), folded))
            return [terms, words, rates]
        return run

    return append_columns(sample, ["text"], start, [StructField("terms", ArrayType(StringType())), StructField(
        "words", ArrayType(StringType())), StructField("rate", DoubleType())], ["toxic"])


def choose_terms(weights: dict[str, float], found: list[tuple[int, list[str]]], least: float = LEAST_GAIN) -> dict[str, float]:
    """The terms that explain the toxic texts, one after the other.

    Each text that a chosen term explains counts half as much for every further
    term, so chance companions of toxic terms stay out; a clean text counts
    against a term. Of terms that do equally well the longest word beginning that
    counts from its first use wins, and terms that begin alike are taken once.
    """
    texts: dict[str, list[int]] = defaultdict(list)
    for i, (_, terms) in enumerate(found):
        for term in terms:
            texts[term].append(i)
    worth = [1.0 if toxic else -2.0 for toxic, _ in found]
    chosen: dict[str, float] = {}
    while texts:
        gain, _, _, term = max((round(sum(worth[i] for i in at), 6), -t.endswith((" ", SEVERAL)), len(t), t) for t, at in texts.items())
        if gain < least:
            break
        chosen[term] = weights[term]
        for i in texts[term]:
            worth[i] *= 0.5 if worth[i] > 0 else 1
        texts = {t: at for t, at in texts.items() if not alike(t, term)}
    return chosen


def alike(a: str, b: str) -> bool:
    """Whether one term is a beginning of the other."""
    return a.startswith(bare(b)) or b.startswith(bare(a))


def best_cut(rates: list[tuple[float, int, int]]) -> float:
    """The rate that parts (rate, toxic, rows) best, with both classes weighing the same."""
    total = [sum(n for _, t, n in rates if t == k) or 1 for k in (0, 1)]
    by_rate: dict[float, list[int]] = defaultdict(lambda: [0, 0])
    for r, toxic, n in rates:
        by_rate[r][toxic] += n
    below, best, cut, last = [0, 0], -1.0, 0.1, 0.0
    for r in sorted(by_rate):
        right = below[0] / total[0] + 1 - below[1] / total[1]
        if r > 0 and right > best:
            best, cut = right, (last + r) / 2
        below = [a + b for a, b in zip(below, by_rate[r])]
        last = r
    return cut


def score_column(df: DataFrame, lexicon: Lexicon, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3). Null and empty texts score 0."""
    def start():
        matcher = lexicon.matcher()

        def run(texts):
            scores = []
            for body in texts.to_pylist():
                folded = fold(body)
                value = rate(sum(w for _, _, w in hits(matcher, folded)), folded)
                scores.append(value / (value + lexicon.half))
            return [scores, [int(s >= CUT) for s in scores]]
        return run

    return append_columns(df, [text], start, [StructField("score", DoubleType()),
                                              StructField("predicted", IntegerType())], keep)
