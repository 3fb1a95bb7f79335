"""Toxicity of documents, from a learnt lexicon that also catches misspelled terms.

Terms and stems that mark toxic documents are learnt from labelled rows and put
into one trie. Each distinct word of the corpus is looked up by walking the
trie together with a Levenshtein automaton, which drops every branch that needs
too many edits. A term inside quotation marks, or near words that report
speech, counts apart from one used in earnest, and a logistic model weighs both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import id_residue, in_slices, stored, table

#: About how many labelled documents the lexicon and the model are learnt from.
LABELLED_ROWS = 20_000
#: The lexicon's size bound.
MOST_TERMS = 5_000
#: Lower confidence bound of a term's log odds for toxic documents, and the documents it needs.
LEAST_ODDS, LEAST_DOCUMENTS = 1.5, 5
STEM_LENGTHS = range(4, 9)
#: Shorter terms must be spelled right, since too many words are one edit away.
FUZZY_LENGTH = 5
WINDOW = 8
#: Words that report what somebody else said.
REPORTING = {"said", "says", "wrote", "writes", "called", "quoted", "quote", "quotes", "term", "word"}
#: Opening quotation marks, with what closes them. An apostrophe inside a word or after it opens nothing.
QUOTES = {'"': '"', "“": "”", "„": "“”", "«": "»", "‘": "’"}
#: A mark that nothing closes for so many words was none.
LONGEST_QUOTE = 40
EDGES = re.compile(r"^\W+|\W+$")
TABLE_ROWS = 500_000


class Trie:
    """Whole terms and open stems; a stem fits every word that starts with it."""

    def __init__(self, terms: dict[str, float]):
        self.root: dict = {}
        # One edit leaves the first two letters of a long enough term as they are, or else its last three.
        fuzzy = [term[:-1] for term in terms if term.endswith("$") and len(term) > FUZZY_LENGTH]
        self.starts, self.ends = {term[:2] for term in fuzzy}, {term[-3:] for term in fuzzy}
        for term, weight in terms.items():
            node = self.root
            for letter in term.rstrip("$"):
                node = node.setdefault(letter, {})
            node["whole" if term.endswith("$") else "stem"] = (weight, len(term.rstrip("$")))

    def find(self, word: str) -> tuple[float, int] | None:
        """(weight, edits) of the best term for ``word``: without edits if there is one, else one edit away."""
        node = self.root
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            if "stem" in node:
                return node["stem"][0], 0
        if node and "whole" in node:
            return node["whole"][0], 0
        if len(word) < FUZZY_LENGTH - 1 or word[:2] not in self.starts and word[-3:] not in self.ends:
            return None
        return self._near(self.root, word, 0, 1)

    def _near(self, node: dict, word: str, at: int, edits: int) -> tuple[float, int] | None:
        """The states (place in the word, edits left) of the automaton, one trie branch at a time."""
        if len(word) - at <= edits and "whole" in node and node["whole"][1] >= FUZZY_LENGTH:
            return node["whole"][0], 1
        if at < len(word) and word[at] in node:
            if found := self._near(node[word[at]], word, at + 1, edits):
                return found
        if edits:
            if at < len(word) and (found := self._near(node, word, at + 1, 0)):  # a letter too many
                return found
            for letter, below in node.items():
                if len(letter) == 1:  # a letter missing, or a wrong one
                    if (found := self._near(below, word, at, 0)) or at < len(word) and (found := self._near(below, word, at + 1, 0)):
                        return found
        return None


def _terms(words: set[str]) -> set[str]:
    plain = {EDGES.sub("", word) for word in words}
    return {word + "$" for word in plain if len(word) > 2} | {word[:n] for word in plain for n in STEM_LENGTHS if len(word) >= n}


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms (closed by ``$``) and stems with their log odds, from (toxic, text) rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {0: Counter(), 1: Counter()}
        for toxic, texts in in_slices(batches):
            for label, text in zip(toxic.to_pylist(), texts):
                sums[label].update(_terms({*text.lower().split()}))
                sums[label][""] += 1
        terms = list(sums[0] | sums[1])
        for start in range(0, len(terms), 100_000):
            part = terms[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([sums[k][t] for t in part], pa.int64()) for k in (1, 0))], names=["term", "toxic", "clean"])

    totals = labelled.mapInArrow(count, "term string, toxic bigint, clean bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = stored(totals.filter(f"term = '' or toxic >= {LEAST_DOCUMENTS}"), "terms")
    all_rows = totals.filter("term = ''").first()
    if all_rows is None:
        return {}
    t, c = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(t / (all_rows.toxic + 1)) - F.log(c / (all_rows.clean + 1))
    marked = totals.filter("term != ''").withColumn("odds", odds - 1.96 * F.sqrt(1 / t + 1 / c)).filter(F.col("odds") > LEAST_ODDS)
    found = {row.term: row.odds for row in marked.orderBy(F.desc("odds"), "term").limit(MOST_TERMS).collect()}
    # A stem speaks for all longer terms that start with it.
    return {term: odds for term, odds in found.items() if term.endswith("$") or not any(term[:n] in found for n in STEM_LENGTHS if n < len(term))}


def quoted_words(words: list[str]) -> list[bool]:
    """Whether each word stands between an opening quotation mark, at a word's start, and its closing one, at a word's end."""
    inside, opened, closing = [False] * len(words), None, ""
    for at, word in enumerate(words):
        if opened is None or at - opened > LONGEST_QUOTE:
            opened, closing = (at, QUOTES[word[0]]) if word[0] in QUOTES else (None, "")
        last = word.rstrip(".,;:!?)")[-1:]
        if opened is not None and last and last in closing and (at > opened or len(word) > 1):
            inside[opened : at + 1] = [True] * (at + 1 - opened)
            opened = None
    return inside


class Lexicon:
    """Looks up words, each distinct one once."""

    def __init__(self, terms: dict[str, float]):
        self.trie, self.known = Trie(terms), {}

    def features(self, text: str) -> list[float]:
        """Weights of terms in earnest, of quoted ones and of misspelled ones, and their number per word."""
        words = text.lower().split()
        distinct = {*words}
        if len(self.known) > TABLE_ROWS:
            self.known = {}
        for word in distinct.difference(self.known):
            self.known[word] = self.trie.find(word if word.isalpha() else EDGES.sub("", word))
        hits = {word: found for word in distinct if (found := self.known[word])}
        earnest, quoted, misspelled, n = 0.0, 0.0, 0.0, 0
        if hits:
            inside = quoted_words(words)
            for at, word in enumerate(words):
                if word in hits:
                    weight, edits = hits[word]
                    n += 1
                    if inside[at] or not REPORTING.isdisjoint(words[max(0, at - WINDOW) : at]):
                        quoted += weight
                    elif edits:
                        misspelled += weight
                    else:
                        earnest += weight
        return [float(np.log1p(earnest)), float(np.log1p(quoted)), float(np.log1p(misspelled)), float(np.log1p(100 * n / max(len(words), 1)))]


@lru_cache(1)
def lexicon_of(terms: tuple[tuple[str, float], ...]) -> Lexicon:
    """One lexicon, and so one table of known words, for all tasks that a Python worker runs."""
    return Lexicon(dict(terms))


class Model(NamedTuple):
    terms: tuple[tuple[str, float], ...]
    weights: np.ndarray


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(25 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (labels - p) - ridge @ weights)
    return weights


def learn_toxicity(documents: DataFrame, labels: DataFrame, is_training: Column, *, rows: int = LABELLED_ROWS) -> Model:
    """A model from about ``rows`` labelled documents that ``is_training`` admits. Rows without a label are left out."""
    marked = labels.filter(F.col("toxic").isin(0, 1) & is_training).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(marked.count(), 1))
    chosen = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    labelled = stored(chosen.join(documents.select("doc_id", "text"), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")).select("toxic", "text"), "labelled")
    terms = tuple(learn_lexicon(labelled).items())
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = lexicon_of(shared.value)
        for toxic, texts in in_slices(batches):
            yield pa.RecordBatch.from_arrays([toxic, pa.array([lexicon.features(text) for text in texts], pa.list_(pa.float64()))], names=["toxic", "features"])

    found = labelled.mapInArrow(measure, "toxic int, features array<double>").toArrow()
    return Model(terms, fit_weights(np.array(found["features"].to_pylist(), float).reshape(-1, 4), found["toxic"].to_numpy()))


def toxicity_scores(documents: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``score``, the probability that it is toxic.

    A null or empty text has no terms and gets the score of such texts.
    Repeated rows keep one row each, null ids stay null, and other columns are
    ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = lexicon_of(shared.value.terms), shared.value.weights
        for ids, texts in in_slices(batches):
            features = np.array([lexicon.features(text) + [1.0] for text in texts])
            yield pa.RecordBatch.from_arrays([ids, pa.array(1 / (1 + np.exp(-np.clip(features @ weights, -30, 30))))], names=[id_col, "score"])

    return documents.select(id_col, text_col).mapInArrow(score, schema)


HOLD_OUT = 5


def document_model(spark: SparkSession, folder: str) -> Model:
    """The model of the labelled documents that are not held out."""
    return learn_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), id_residue(F.col("doc_id"), HOLD_OUT) != 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document."""
    scores = toxicity_scores(table(spark, folder, "documents"), document_model(spark, folder))
    return scores.select("doc_id", (id_residue(F.col("doc_id"), HOLD_OUT) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
