import os
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tideline.llm.common import tokenizer_file
from tideline.llm.pieces import PieceCodec, piece_digests, piece_ids

MODEL = open(tokenizer_file("piece_bpe_32k.model"), "rb").read() if "TOKENIZER_DIR" in os.environ else b""
pytestmark = pytest.mark.skipif(not MODEL, reason="needs TOKENIZER_DIR")
ODD = ["", " ", "  ", "a ", " a", "▁", "a▁b ", "x\ny\t z\r", "\x00 \x7f", "<s> </s> <unk> <0x41>", "é 😀", "\u00a0 \u3000 \ufeff", "long" * 5000 + " end", "a" + " " * 300 + "b"]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(MODEL)


def whole(text):
    processor = SentencePieceProcessor(model_proto=MODEL)
    ids = processor.encode(text)
    return ",".join(map(str, ids)), processor.decode(ids)


def test_chunks_give_the_ids_of_whole_texts(codec):
    assert codec.separable
    assert list(codec.round_trip(ODD)) == [whole(t) for t in ODD]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n▁aeth.,"), st.characters(exclude_categories=["Cs"]))), max_size=4))
def test_any_text(codec, texts):
    assert list(codec.round_trip(texts)) == [whole(t) for t in texts]


def test_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, *ODD, ODD[-1]])] + [(None, "a b", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in piece_digests(documents, MODEL).collect()}
    kept = {r.doc_id: r for r in piece_ids(documents, MODEL).collect()}
    assert len(got) == len(kept) == len(rows)
    for doc_id, text, _ in rows:
        ids, decoded = whole(text or "")
        assert tuple(got[doc_id])[1:] == (ids.count(",") + bool(ids), sha256(ids.encode()).hexdigest(), sha256(decoded.encode()).hexdigest())
        assert (",".join(map(str, kept[doc_id].ids)), kept[doc_id].decoded) == (ids, decoded)
    assert piece_digests(documents.limit(0), MODEL).collect() == []
