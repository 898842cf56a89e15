"""Toxicity from a weighted lexicon that is learned from labelled texts.

Texts are folded first: look-alike letters of other scripts become Latin ones
and digits that stand for letters become these. An Aho-Corasick automaton then
finds all terms in one pass, whole words or word beginnings, together with
exception phrases, which take back the weight of the terms in them. The sum of
weights is normalised by the text's length and mapped to 0..1.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cyrillic and Greek letters and the Latin ones that they look like.
_LOOKALIKES = {"авсенікмортухѕј": "abcehikmoptyxsj", "αβεικνορτυχ": "abeikvoptux"}
# Digits and signs written for letters. One, l and i are not told apart.
_WRITTEN_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "l": "i"}
# Phrases in which a term is innocent.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "scum of the pond", "toxic waste", "stupid question")

SAMPLE_TOXIC = 700  # labelled texts that the lexicon is learned from, at most
SAMPLE_CLEAN = 2_800
SHORTEST_STEM, LONGEST_STEM = 4, 12
LEAST_TEXTS = 3  # toxic texts of the sample that hold a term


def _folding() -> dict[int, str]:
    table = {code: " " for code in range(128) if not chr(code).isalnum()}
    table |= {ord(c): " " for c in " «»“”‘’„…–—·¡¿"}
    table |= {code: chr(code).lower() for code in range(65, 91)}
    for letters, latin in _LOOKALIKES.items():
        table |= {ord(a): _WRITTEN_FOR.get(b, b) for a, b in zip(letters, latin, strict=True)}
    table |= {ord(a): b for a, b in _WRITTEN_FOR.items()}
    return table | {ord("L"): "i"}


_FOLDING = _folding()


def fold(text: str) -> str:
    """Lower-case text in which all spellings of a term agree, words between spaces."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).lower()
    return f" {text.translate(_FOLDING)} "


@dataclass
class ToxicityModel:
    """Weights of folded terms (with their leading space) and the score's slope and offset."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0
    exceptions: tuple[str, ...] = EXCEPTIONS
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}  # each worker builds its own

    def automaton(self):
        if self._automaton is None:
            terms = self.weights
            # A phrase takes back what the terms in it weigh; what isn't in the lexicon needs no exception.
            phrases = {p: -sum(w for term, w in terms.items() if term in p) for p in map(fold, self.exceptions)}
            self._automaton = ahocorasick.Automaton()
            for term, weight in {**terms, **{p: w for p, w in phrases.items() if w}}.items():
                self._automaton.add_word(term, weight)
            self._automaton.make_automaton()
        return self._automaton

    def density(self, text: str) -> float:
        """Weight of the terms found, over the root of the number of words."""
        folded = fold(text)
        found = sum(weight for _, weight in self.automaton().iter(folded)) if self.weights else 0
        return max(found, 0) / math.sqrt(10 + folded.count(" ")) if found else 0.0

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.density(text) + self.offset))))


def _spans(word: str) -> list[str]:
    """The whole word and its beginnings, as the automaton looks for them."""
    return [f" {word} ", *(f" {word[:k]}" for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM)))]


def learn_lexicon(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Choose the words and word beginnings that mark toxic texts, and fit the score.

    A term must stand in several toxic texts after different words (copies of
    one text don't make a term), in next to no clean ones, and in more than
    chance would give one of all candidates. A beginning must be shared by
    several words; it then stands for them. Weights are log odds.
    """
    held: dict[str, set[int]] = defaultdict(set)
    places: dict[str, set[str]] = defaultdict(set)
    forms: dict[str, set[str]] = defaultdict(set)
    for i, text in enumerate(texts):
        if toxic[i]:
            found = fold(text).split()
            for before, word in set(zip(["", *found], found)):
                for term in _spans(word):
                    held[term].add(i)
                    places[term].add(before)
                    forms[term].add(word)
    candidates = {t for t, own in held.items() if min(len(own), len(places[t])) >= LEAST_TEXTS
                  and (t[-1] == " " or len(forms[t]) >= LEAST_TEXTS)}
    heads = {t[1:SHORTEST_STEM + 1].strip() for t in candidates}
    clean: Counter[str] = Counter()
    for text in (text for text, label in zip(texts, toxic) if not label):
        likely = (word for word in set(fold(text).split()) if word[:SHORTEST_STEM] in heads)
        clean.update({term for word in likely for term in _spans(word) if term in candidates})
    n_bad = sum(map(bool, toxic))
    n_clean, chance = len(texts) - n_bad, math.log(max(n_bad, 1) / max(len(texts), 1))
    weights: dict[str, float] = {}
    for term in sorted(candidates, key=lambda t: (len(t), t)):
        n = len(held[term])
        odds = math.log((n + 0.1) / (n_bad + 1)) - math.log((clean[term] + 0.1) / (n_clean + 1))
        likely = clean[term] <= n / 20 and n * chance + math.log(len(candidates)) < 0
        if likely and not any(term[:k] in weights for k in range(SHORTEST_STEM + 1, len(term))):
            weights[term] = round(max(odds, 0.1), 3)
    model = ToxicityModel(weights)
    model.slope, model.offset = _fit_logistic(np.array([model.density(t) for t in texts]), np.array(toxic, float))
    return model


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak prior on both."""
    w, design, prior = np.zeros(2), np.column_stack([x, np.ones_like(x)]), np.diag([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + prior, design.T @ (y - p) - prior @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Learn from a bounded sample of labelled documents.

    At most ``SAMPLE_TOXIC`` and ``SAMPLE_CLEAN`` labels, chosen by a hash of
    the key, are taken; only their texts reach the driver. Null keys and other
    labels than 0 and 1 are left out. Without toxic texts every score is low.
    """
    chosen = [labels.where((F.col(label) == value) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
              .dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(most)
              for value, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # 3,500 short rows at most
    rows = (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(sample, "key")
            .groupBy("key", "label").agg(F.min("text").alias("text")).select("text", "label").collect())
    return learn_lexicon([row["text"] or "" for row in rows], [row["label"] for row in rows])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Column with the probability (0 to 1) that a text is toxic; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64())

    return score(text.cast("string"))
