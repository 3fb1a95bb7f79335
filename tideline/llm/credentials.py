"""Secrets in texts: by their patterns, and by what compression finds new.

Assigned passwords, access keys and long hexadecimal strings have patterns.
Other secrets are random strings near a telling word. A compressor that is
primed with the identifiers the corpus uses most, and that has seen the
surrounding text, packs names, paths and versions into a few bytes, but can do
nothing with a random string. A candidate that adds almost its whole length to
the compressed surroundings is therefore reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import in_slices, table

ASSIGN, ACCESS, HEX, NOVEL = KINDS = ("assign", "access", "hex", "novel")
#: A value given to a telling name: group 2 is the value.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
LEAST_ASSIGNED = 8
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile("[0-9a-f]{32,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~-]{16,}")
SENSITIVE = re.compile("passw|passphrase|secret|token|api.?key|private.?key|access.?key|credential|bearer|authori[sz]ation", re.IGNORECASE)
#: How far before a candidate a telling word may stand, and how much text around it the compressor has seen.
REACH, SURROUNDINGS = 80, 240
#: Compressed bytes that a candidate must add for each of its own.
LEAST_NOVELTY = 0.7

#: Names that stand alone. Parts of longer strings are left out, so that a secret with many copies never becomes known.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+/=~-])[A-Za-z]{4,20}(?![A-Za-z0-9+/=~-])")
#: Identifiers in the dictionary, at most 21 bytes each.
DICTIONARY_WORDS = 4096


def identifier_dictionary(documents: DataFrame, *, words: int = DICTIONARY_WORDS, text_col: str = "text") -> bytes:
    """The identifiers that all texts use most, the most frequent last, where a compressor reaches them most cheaply."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in in_slices(batches, 1 << 24):
            found = Counter()
            for text in texts:
                found.update(IDENTIFIER.findall(text))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counts = documents.select(F.lit(0), text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n"), "word").limit(words).collect()
    return " ".join(row.word for row in reversed(most)).encode()


@lru_cache(1)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def novelty(text: str, start: int, end: int, dictionary: bytes) -> float:
    """Bytes that ``text[start:end]`` adds to its compressed surroundings, for each of its own."""
    candidate = text[start:end]
    # Neither copies nor other random strings nearby may make it known.
    before = CANDIDATE.sub("", text[max(0, start - SURROUNDINGS) : start])
    after = CANDIDATE.sub("", text[end : end + SURROUNDINGS])
    size = lambda part: len(_compressor(dictionary).compress(part.encode()))
    return (size(before + candidate + after) - size(before + after)) / len(candidate)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of secrets with a pattern, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    for kind, pattern in ((1, ACCESS_KEY), (2, HEXADECIMAL)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    return sorted(found)


def _uncovered(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of candidates with a letter and a digit that overlap none of the ``known`` spans."""
    k = covered = 0
    for match in CANDIDATE.finditer(text):
        while k < len(known) and known[k][0] < match.end():
            covered = max(covered, known[k][2])
            k += 1
        if covered <= match.start() and re.search("[0-9]", match[0]) and re.search("[A-Za-z]", match[0]):
            yield match.span()


def secret_spans(text: str, dictionary: bytes) -> list[tuple[int, int, int]]:
    """As :func:`pattern_spans`, with the novel strings that overlap none of those.

    Novelty counts near a telling word, or right after another novel string,
    as the lines of a key follow each other. Once told, a string is reported
    wherever the text has it.
    """
    known = pattern_spans(text)
    candidates, told, last = list(_uncovered(text, known)), set(), -2
    for start, end in candidates:
        sensitive = start - last <= 2 or SENSITIVE.search(text, max(0, start - REACH), start)
        if sensitive and text[start:end] not in told and novelty(text, start, end, dictionary) >= LEAST_NOVELTY:
            told.add(text[start:end])
        if text[start:end] in told:
            last = end
    return sorted(known + [(start, 3, end) for start, end in candidates if text[start:end] in told])


def find_secrets(documents: DataFrame, dictionary: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``secrets``, an array of (kind, start, end) in code points, by start and then by the order of :data:`KINDS`.

    A null text counts as empty and has none. Repeated rows keep one row each,
    null ids stay null, and other columns are ignored. ``dictionary`` comes
    from :func:`identifier_dictionary`; it may be empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(dictionary)
    schema = f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in in_slices(batches):
            found = [[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in secret_spans(text, shared.value)] for text in texts]
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, kind)], names=[id_col, "secrets"])

    return documents.select(id_col, text_col).mapInArrow(scan, schema)


def _written(secrets: Column) -> Column:
    """``kind:start:end`` of each, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    documents = table(spark, folder, "documents")
    found = find_secrets(documents, identifier_dictionary(documents))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in (ASSIGN, ACCESS, HEX)]
    return found.select("doc_id", *counts, F.sha2(_written(of_kind(ASSIGN, ACCESS, HEX)).cast("binary"), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
