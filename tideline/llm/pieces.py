"""SentencePiece ids of whole texts by way of a table of distinct chunks.

The model marks every space with U+2581. When none of its pieces holds the
marker after another character, no piece reaches from one marked word into
the next, so each word is segmented on its own. A task therefore segments each
distinct marked word once, keeps the result in a table, and joins the ids back
by their position in the text. Nothing is shuffled. The table is emptied when
it reaches ``TABLE_ROWS`` words, so its memory does not grow with the corpus.
Models whose pieces or normalisation cross the markers encode whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tideline.llm.common import in_slices, table, tokenizer_file

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
TABLE_ROWS = 1_000_000
#: Longer chunks are seldom repeated and would fill the table.
LONGEST_KEPT = 60
#: Texts that a model must leave as they are for its words to be separable.
PLAIN = ("  two  spaces ", "Ａ b", "\ttab\nline\r")


class PieceCodec:
    """Encodes and decodes whole texts exactly as the processor does."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.numbers = [str(i) for i in range(len(pieces))]
        self.separable = not any(MARK in piece.lstrip(MARK) for piece in pieces) and all(self.processor.decode(self.processor.encode(t)) == t for t in PLAIN)
        #: The text of each piece; that of a byte piece is its character, if it is one.
        self.texts = [self.processor.decode([i]) if self.processor.is_byte(i) else piece for i, piece in enumerate(pieces)]
        #: Ids, joined by commas, of every distinct marked word.
        self.ids: dict[str, str] = {}
        #: What a marked word decodes to, where that is not the word itself.
        self.changed: dict[str, str] = {}

    def _segment(self, words: list[str]) -> None:
        """Add words to the table."""
        lone_mark = [self.processor.piece_to_id(MARK)]
        # The processor puts the first marker before a text by itself.
        for word, ids in zip(words, self.processor.encode([word[1:] for word in words], num_threads=1)):
            ids = ids or lone_mark
            self.ids[word] = ",".join([self.numbers[i] for i in ids])
            if "".join([self.texts[i] for i in ids]) != word:
                decoded = MARK + self.processor.decode(ids)
                if decoded != word:
                    self.changed[word] = decoded

    def round_trip(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Per text: its ids joined by commas, and the text they decode to."""
        if not self.separable:
            for text in texts:
                ids = self.processor.encode(text)
                yield ",".join(map(str, ids)), self.processor.decode(ids)
            return
        marked = [MARK + text.replace(" ", MARK) if text else "" for text in texts]
        split = [MARKED_WORD.findall(text) for text in marked]
        distinct = set().union(*split)
        if len(self.ids) + len(distinct) > TABLE_ROWS:
            self.ids, self.changed = {}, {}
        self._segment(list(distinct - self.ids.keys()))
        changed = distinct & self.changed.keys()
        for text, words in zip(marked, split):
            if changed and not changed.isdisjoint(words):
                text = "".join([self.changed.get(word, word) for word in words])
            yield ",".join([self.ids[word] for word in words]), text[1:].replace(MARK, " ")
        for word in distinct:
            if len(word) > LONGEST_KEPT:
                del self.ids[word]
                self.changed.pop(word, None)


@lru_cache(1)
def codec_of(model: bytes) -> PieceCodec:
    """One codec, and so one table, for all tasks that a Python worker runs."""
    return PieceCodec(model)


def piece_ids(documents: DataFrame, model: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``ids`` (its piece ids) and ``decoded``, the text they decode to.

    A null text counts as empty and has no ids. Repeated rows keep one row
    each, null ids stay null, and other columns are ignored.
    """
    return _coded(documents, model, id_col, text_col, "ids array<int>, decoded string", lambda ids, decoded: ([int(i) for i in ids.split(",")] if ids else [], decoded))


def piece_digests(documents: DataFrame, model: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`piece_ids`, but with ``n_tokens`` and SHA-256 digests of the decimal ids joined by commas and of the decoded text."""
    return _coded(documents, model, id_col, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", lambda ids, decoded: (ids.count(",") + bool(ids), sha256(ids.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))


def _coded(documents: DataFrame, model: bytes, id_col: str, text_col: str, columns: str, row) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, {columns}"
    names, kinds = zip(*((field.name, to_arrow_type(field.dataType)) for field in StructType.fromDDL(columns)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for ids, texts in in_slices(batches):
            rows = [row(*found) for found in codec.round_trip(texts)]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))], names=[id_col, *names])

    return documents.select(id_col, text_col).mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of the ids and the decoded text of every document."""
    with open(model_path or tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return piece_digests(table(spark, folder, "documents"), file.read())
