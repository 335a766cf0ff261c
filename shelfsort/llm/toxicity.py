"""Toxicity scores from a lexicon, with misspelled terms and their context.

The lexicon is learned from labelled rows and held in a trie.  A Levenshtein automaton is
intersected with the trie, state by state as words need it, so misspelled terms are found
in one pass over a word.  Terms inside quotation marks count apart from those used directly,
and a logistic model weighs the counts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.blocks import BYTE_CODES, running_hash, span_hash, text_blocks, utf8, word_spans
from shelfsort.llm.pretokens import PretokenTable
from shelfsort.llm.samples import sample_per_label
from shelfsort.session import ship_package

_WORD = re.compile(r"[^\W_]+")
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_OPENING, _CLOSING = "\"'“‘„«‹", "\"'”’“»›"
STEM = 4  # shortest stem that the lexicon may hold
CONTEXT = 5  # words on either side that may hold the quotation marks
NONE, EXACT, MISSPELLED = 0, 1, 2


class LexiconAutomaton:
    """Words within a few edits of a lexicon term: a Levenshtein automaton run along a trie.

    A term that ends in ``*`` is a stem and accepts every word that starts with it.  Terms and
    stems allow one edit after the first letter from five letters on; two swapped neighbours are
    one.  A misspelled stem still has its last letter, or every word that shares the others
    would pass for it.
    A state is the set of trie nodes reached with their edits so far, and its transitions are
    kept once worked out, so that most words end after a few letters."""

    def __init__(self, terms: list[str], spared: frozenset[str] = frozenset(), limit: int = 200_000):
        self.spared, self.limit = spared, limit
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            if term.endswith("*"):
                self.stems[node] = int(len(term) > 5)
            else:
                self.ends[node] = int(len(term) >= 5)
        self._clear()

    def _clear(self) -> None:
        self.states = [self._closed({(0, 0, "")})]
        self.numbers = {self.states[0]: 0}
        self.steps: list[dict[str, int]] = [{}]

    def _closed(self, places: set[tuple[int, int, str]]) -> frozenset:
        """With the places that skip one letter of a term."""
        return frozenset(places | {(child, 1, "") for node, edits, swapped in places if node and not edits and not swapped
                                   for child in self.children[node].values()})

    def _reached(self, node: int, edits: int) -> set[tuple[int, int, str]]:
        """A node whose letter was read; the end of a stem also holds for whatever follows."""
        return {(node, edits, ""), *([(node, edits, "*")] if edits <= self.stems.get(node, -1) else [])}

    def _step(self, state: int, letter: str) -> int:
        new = set()
        for node, edits, swapped in self.states[state]:
            if swapped:  # the second letter of a swapped pair, or any letter after a stem
                if swapped == "*":
                    new.add((node, edits, "*"))
                elif letter == swapped:
                    new |= self._reached(node, edits)
                continue
            for key, child in self.children[node].items():
                if key == letter:
                    new |= self._reached(child, edits)
                elif node and not edits:
                    new.add((child, 1, ""))
                    if letter in self.children[child]:
                        new.add((self.children[child][letter], 1, key))
            if node and not edits:
                new.add((node, 1, ""))
        closed = self._closed(new)
        if closed not in self.numbers:
            self.numbers[closed] = len(self.states)
            self.states.append(closed)
            self.steps.append({})
        self.steps[state][letter] = self.numbers[closed]
        return self.numbers[closed]

    def match(self, word: str) -> int:
        """Whether a lower-case word is a term, a misspelled one, or neither."""
        if len(self.states) > self.limit:
            self._clear()
        state, begun = 0, ""
        for k, letter in enumerate(word, 1):
            state = self.steps[state].get(letter, -1) if letter in self.steps[state] else self._step(state, letter)
            places = self.states[state]
            if not places:
                return NONE
            if self.stems and (met := [edits for _, edits, swapped in places if swapped == "*"]):
                if not min(met):
                    return EXACT
                begun = begun or word[:k]  # where the first misspelled stem ends
        best = [edits for node, edits, swapped in self.states[state]
                if swapped == "*" or not swapped and edits <= self.ends.get(node, -1)]
        if not best:
            return NONE
        return EXACT if min(best) == 0 else NONE if self.spared & {word, begun} else MISSPELLED


@dataclass
class ToxicityModel:
    """Lexicon terms, ordinary words that resemble them with their beginnings, and the weights of
    the counts."""

    terms: list[str] = field(default_factory=list)
    spared: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 4.0, 1.0, 0.0, 0.5]))


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks open within a few words before a term and close within a few after it."""
    before, after = text[max(0, start - 60):start].split(" "), text[end:end + 60].split(" ")
    opened = any(w[:1] and w[0] in _OPENING for w in [*before[-CONTEXT - 1:-1], before[-1].lstrip("([")])
    closed = any(w.rstrip(".,;:!?)]")[-1:] and w.rstrip(".,;:!?)]")[-1] in _CLOSING for w in after[:CONTEXT + 1])
    return opened and closed


def _features(found: list[tuple[int, bool]]) -> list[float]:
    """Whether a term is used directly, and dampened counts of direct terms, of the misspelled
    ones among them and of quoted terms."""
    counts = Counter("quoted" if quoted else kind for kind, quoted in found)
    direct = counts[EXACT] + counts[MISSPELLED]
    return [1.0, float(direct > 0), *np.log1p([direct, counts[MISSPELLED], counts["quoted"]])]


def _terms_in(text: str, automaton: LexiconAutomaton) -> list[tuple[int, bool]]:
    lowered = text.lower()
    return [(kind, is_quoted(lowered, *m.span())) for m in _WORD.finditer(lowered)
            if (kind := automaton.match(m[0]))]


def learn_terms(toxic: list[str], clean: list[str], most: int = 500) -> list[str]:
    """Words and stems that stand in toxic texts far more often than in clean ones.

    Ranked by the likelihood ratio of the two shares, which must be the higher the more terms
    there are to choose from; a term covered by a better one is left out.  What copies of one text share is counted once: a term counts
    as often as it stands between different neighbours.  The whole words that a stem stands for in
    at least three toxic texts follow the terms, so that misspellings after the stem are known too."""
    held = [Counter(), Counter()]
    for count, texts in zip(held, (clean, toxic), strict=True):
        for text in texts:
            count.update({part for word in set(_WORD.findall(text.lower())) for part in _parts(word)})
    totals = np.array([len(clean), len(toxic)], float)

    def ratio(term: str, often: int) -> float:
        seen = np.array([held[0][term], often], float)
        if often < 3 or seen[1] * totals[0] <= 20 * seen[0] * totals[1]:
            return 0.0
        return 2 * float((seen * np.log(np.maximum(seen, 1e-9) * totals.sum() / (seen.sum() * totals))).sum())

    least = 2 * np.log(max(len(held[1]), 2))
    likely = {term for term, often in held[1].items() if ratio(term, often) >= least}
    neighbours: dict[str, set] = {term: set() for term in likely}
    for text in toxic:
        words = ["", *_WORD.findall(text.lower()), ""]
        for k in range(1, len(words) - 1):
            for part in _parts(words[k]):
                if part in likely:
                    neighbours[part].add((words[k - 1], words[k + 1]))
    counts = {term: min(held[1][term], len(near)) for term, near in neighbours.items()}
    scores = {term: score for term in likely if (score := ratio(term, counts[term])) >= least}
    kept: list[str] = []
    for term in sorted(scores, key=lambda t: (-round(scores[t], 6), t.endswith("*"), -len(t), t)):
        stem = term.rstrip("*")
        if len(kept) == most or any(stem.startswith(k.rstrip("*")) or k.startswith(stem) for k in kept):
            continue
        # The longest stem that loses next to nothing is the most specific one.
        longer = [t for t in scores if t.startswith(stem) and counts[t] >= 0.95 * counts[term]]
        kept.append(max(longer, key=lambda t: (len(t.rstrip("*")), not t.endswith("*"), t)))
    stems = tuple(term[:-1] for term in kept if term.endswith("*"))
    return kept + sorted(word for word, often in held[1].items() if often >= 3 and not word.endswith("*") and word.startswith(stems))


def _parts(word: str) -> list[str]:
    """A word and the stems that it may be counted for."""
    return [word, *(word[:k] + "*" for k in range(STEM, min(9, len(word))))]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Learn the lexicon and the weights from documents whose ``doc_id`` is in ``labels``.

    About ``per_label`` labels of each ``toxic`` value are chosen, so the side that is sent to
    every executor is bounded; their texts are gathered where the job is started.  Rows without
    text or label are ignored.  Without texts of both labels the lexicon is empty and every
    score is low."""
    chosen = sample_per_label(labels.select("doc_id", "toxic"), "toxic", "doc_id", per_label).distinct()
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas())
    toxic, clean = (rows["text"][rows["toxic"] == k].tolist() for k in (1, 0))
    if not toxic or not clean:
        return ToxicityModel()
    terms = learn_terms(toxic, clean)
    rough = LexiconAutomaton(terms)
    ordinary = {w for t in clean for w in set(_WORD.findall(t.lower())) if rough.match(w) == MISSPELLED}
    spared = frozenset(w[:k] for w in ordinary for k in range(STEM, len(w) + 1))
    automaton = LexiconAutomaton(terms, spared)
    x = np.array([_features(_terms_in(t, automaton)) for t in [*toxic, *clean]])
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    return ToxicityModel(terms, spared, _fit_weights(x, y, ToxicityModel().weights))


def _fit_weights(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic weights by Newton steps, drawn to the prior where the rows say little."""
    weights = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + strength * (weights - prior)
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(prior)), slope)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` (0 to 1), ``n_direct``,
    ``n_misspelled`` and ``n_quoted`` terms.

    A null or empty text gets the score of a text without terms.  Repeated rows give repeated
    results; other columns are not read."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        automaton = LexiconAutomaton(model.terms, model.spared)
        table, is_term = PretokenTable(), np.empty(0, bool)
        for rows, text in text_blocks(batches):
            if table.full:
                table.clear()
                is_term = np.empty(0, bool)
            data, offsets = utf8(text)
            lower = _LOWER[data]
            starts, ends, at = word_spans(_WORD_BYTE[data], offsets)
            hashes = span_hash(running_hash(BYTE_CODES[lower]), starts, ends)
            numbers, fresh = table.number(hashes)
            # A run of word bytes may hold signs beyond ASCII, such as typographic quotes.
            is_term = np.append(is_term, [
                any(automaton.match(w) for w in _WORD.findall(lower[a:b].tobytes().decode(errors="ignore").lower()))
                for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist(), strict=True)]).astype(bool)
            hit = np.zeros(len(text), bool)
            hit[np.searchsorted(at, np.flatnonzero(is_term[numbers]), "right") - 1] = True
            found = [_terms_in(text[k].as_py(), automaton) if h else [] for k, h in enumerate(hit.tolist())]
            chance = 1 / (1 + np.exp(-np.clip(np.array([_features(f) for f in found]) @ model.weights, -30, 30)))
            counts = [[sum(quoted if kind is None else k == kind and not quoted for k, quoted in f) for f in found]
                      for kind in (EXACT, MISSPELLED, None)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(chance), *(pa.array(c, pa.int64()) for c in counts)],
                names=["doc_id", "score", "n_direct", "n_misspelled", "n_quoted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, n_direct long, n_misspelled long, n_quoted long")
