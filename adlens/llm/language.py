"""Language identification by unigram models over all segmentations of each word.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut the word
into pieces, found with the forward algorithm; a text's is the product over
its words. Piece probabilities are fitted by expectation maximisation to word
counts from a bounded sample of labelled documents per language.

Words are lower-cased; those without a letter say nothing about the language.
Texts without any letter, and null texts, are ``und`` with score 0. Without
labelled documents to learn from, every text is ``und``. Repeated rows are kept.
"""

from __future__ import annotations

import functools
from string import punctuation
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.columns import words_of
from adlens.llm.texts import map_texts, split_words

UNDETERMINED = "und"
# The fit sees about this many documents of each language, and this many of
# the words that are most frequent in them.
SAMPLE_DOCUMENTS = 1000
SAMPLE_WORDS = 60_000
ROUNDS = 4

WORD_START = "▁"
UNKNOWN = "\x01"
# Every character of a word multiplies its probability by this much in all
# languages alike, which keeps those of words up to SHORT above the smallest
# double. Longer ones are summed as logarithms.
SCALE = 100.0
SHORT = 24
# Memory bounds the work at once. A word beyond LONGEST characters, such as
# encoded data, is scored in runs of that length, and no piece spans two of them.
LONGEST = 20_000
CHARACTERS_AT_ONCE = 200_000


class Lattice(NamedTuple):
    """All pieces found in some words: edges between places in their joined text."""

    begins: np.ndarray
    ends: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    levels: list[slice]
    places: int


class Pieces:
    """The vocabulary, with single characters it lacks mapped to one unknown piece."""

    def __init__(self, pieces: list[str]):
        self.pieces = [UNKNOWN, *pieces]
        self.sizes = np.array([len(p) for p in self.pieces])

    def __reduce__(self):
        return Pieces, (self.pieces[1:],)

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            automaton.add_word(piece, i)
        automaton.make_automaton()
        return automaton

    @functools.cached_property
    def characters(self) -> dict[int, int]:
        class Known(dict):
            def __missing__(self, character: int) -> int:
                self[character] = ord(UNKNOWN)
                return self[character]

        return Known({ord(p): ord(p) for p in [*self.pieces, "\n"] if len(p) == 1})

    def lattice(self, units: list[str]) -> Lattice:
        """Find every piece in every unit; edges come in order of their level, the place in the unit."""
        text = "\n".join(units).translate(self.characters)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
        found = np.array(list(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        target = found[:, 0] + 1
        level = target - np.repeat(begins, sizes + 1)[target - 1]
        order = np.argsort(level, kind="stable")
        bounds = np.searchsorted(level[order], np.arange(1, sizes.max(initial=0) + 2))
        target, piece = target[order], found[order, 1]
        return Lattice(begins, ends, target - self.sizes[piece], target, piece,
                       [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b > a],
                       len(text) + 1)


def read_pieces(path: str) -> Pieces:
    """The text pieces of a sentencepiece vocabulary file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return Pieces([model.id_to_piece(i) for i in range(model.get_piece_size())
                   if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))])


def forward(lattice: Lattice, probability: np.ndarray, logs: bool = False) -> np.ndarray:
    """Per language and place, the summed probability of all ways to get there; with ``logs``, all are logarithms."""
    times, plus, never, always = ((np.add, np.logaddexp, -np.inf, 0.0) if logs
                                  else (np.multiply, np.add, 0.0, 1.0))
    reached = np.full((len(probability), lattice.places), never)
    reached[:, lattice.begins] = always
    for level in lattice.levels:
        target = lattice.target[level]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        ways = times(reached[:, lattice.source[level]], probability[:, lattice.piece[level]])
        reached[:, target[first]] = plus.reduceat(ways, first, axis=1)
    return reached


def _expected_counts(lattice: Lattice, logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each language is expected to use each piece in words seen ``counts`` times."""
    reached = forward(lattice, logs, logs=True)
    passed = np.zeros_like(reached)  # how often a place is expected to be a cut
    passed[:, lattice.ends] = counts
    expected = np.zeros_like(logs)
    for level in reversed(lattice.levels):
        source, target, piece = lattice.source[level], lattice.target[level], lattice.piece[level]
        share = np.exp(reached[:, source] + logs[:, piece] - reached[:, target])
        for language, uses in enumerate(passed[:, target] * share):
            low = source.min()
            more = np.bincount(source - low, uses)
            passed[language, low:low + len(more)] += more
            expected[language] += np.bincount(piece, uses, logs.shape[1])
    return expected


def _batches(units: list[str]) -> list[np.ndarray]:
    """Places of units to work on at once, by length; short and long ones are apart."""
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    group = 2 * (np.cumsum(sizes) // CHARACTERS_AT_ONCE) + (sizes > SHORT)
    return np.split(order, np.flatnonzero(np.diff(group)) + 1) if units else []


def units_of(word: str) -> list[str]:
    """The lower-cased word with its start marked and marks around it left out, in runs that are not too long."""
    marked = WORD_START + word.lower().strip(punctuation)
    return [marked[i:i + LONGEST] for i in range(0, len(marked), LONGEST)]


class LanguageModel(NamedTuple):
    """Languages and the scaled probability of each piece in each of them."""

    languages: list[str]
    pieces: Pieces
    probability: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language, up to a shared constant."""
        units = [units_of(word) if any(map(str.isalpha, word)) else [] for word in words]
        owner = np.repeat(np.arange(len(words)), list(map(len, units)))
        places: dict[str, int] = {}  # many words have the same units
        place = [places.setdefault(unit, len(places)) for own in units for unit in own]
        distinct = list(places)
        logs = np.zeros((len(self.languages), len(distinct)))
        for batch in _batches(distinct):
            lattice = self.pieces.lattice([distinct[i] for i in batch])
            if len(distinct[batch[-1]]) > SHORT:
                logs[:, batch] = forward(lattice, np.log(self.probability), logs=True)[:, lattice.ends]
            else:
                logs[:, batch] = np.log(forward(lattice, self.probability)[:, lattice.ends])
        return np.array([np.bincount(owner, of_unit[place], len(words)) for of_unit in logs])

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The likeliest language of each text and its posterior probability."""
        if not self.languages:
            return (pa.array([UNDETERMINED] * len(texts), pa.string()),
                    pa.array([0.0] * len(texts), pa.float64()))
        words = split_words(texts)
        values = words.values.to_pylist()
        letters = np.fromiter((any(map(str.isalpha, w)) for w in values), np.int64, len(values))
        text_of = np.repeat(np.arange(len(texts)), np.diff(words.starts))
        known, *logs = (np.bincount(text_of, of_word[words.codes], len(texts))
                        for of_word in [letters, *self.word_scores(values)])
        known, logs = known > 0, np.array(logs)
        share = np.exp(logs - logs.max(axis=0))
        names = np.array([*self.languages, UNDETERMINED], object)
        return (pa.array(names[np.where(known, logs.argmax(axis=0), -1)], pa.string()),
                pa.array(np.where(known, 1 / share.sum(axis=0), 0.0)))


def fit(labelled: DataFrame, pieces: Pieces) -> LanguageModel:
    """Fit a model to documents with ``doc_id``, ``text`` and ``lang``; null languages are left out."""
    labelled = labelled.where("lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((0, len(pieces.pieces))))

    def per_language(value) -> Column:
        return F.create_map(*(F.lit(x) for lang in languages for x in (lang, value(sizes[lang]))))[
            F.col("lang")]

    share = per_language(lambda n: min(1.0, SAMPLE_DOCUMENTS / n))
    seen = per_language(lambda n: float(min(n, SAMPLE_DOCUMENTS)))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    words = (sample.select("lang", F.explode(words_of(F.lower("text"))).alias("word"))
             .groupBy("lang", "word").count()
             .withColumn("often", F.col("count") / seen)
             .orderBy(F.desc("often"), "lang", "word").limit(SAMPLE_WORDS).collect())
    units: dict[str, np.ndarray] = {}
    for row in words:
        if any(map(str.isalpha, row.word)):
            for unit in units_of(row.word):
                units.setdefault(unit, np.zeros(len(languages)))[languages.index(row.lang)] += row["count"]
    return LanguageModel(languages, pieces, _fit_pieces(units, pieces, len(languages)))


def _fit_pieces(units: dict[str, np.ndarray], pieces: Pieces, languages: int) -> np.ndarray:
    names = list(units)
    lattices = [(pieces.lattice([names[i] for i in batch]), np.array([units[names[i]] for i in batch]).T)
                for batch in _batches(names)]
    probability = np.full((languages, len(pieces.pieces)), 1 / len(pieces.pieces))
    for _ in range(ROUNDS):
        # A little of every piece stays possible in every language.
        counts = 0.01 + sum((_expected_counts(lattice, np.log(probability), seen) for lattice, seen in lattices),
                            np.zeros_like(probability))
        probability = counts / counts.sum(axis=1, keepdims=True)
    return probability * SCALE ** pieces.sizes


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the ``keep`` columns of ``docs``."""
    return map_texts(docs, "lang_pred string, score double", model.predict, keep)
