"""Secret scans. Every key, token and password here is made up for the tests."""

import random
import re
import string
from hashlib import sha256

import pytest

from tests.conftest import tables
from tideline.llm.credentials import document_secrets, find_secrets, identifier_dictionary, pattern_spans, secret_spans

WORDS = "version release configuration settings profile account user service client request response default connection factory example document index path".split()
DICTIONARY = " ".join(WORDS).encode()


def directly(text):
    """The patterns as they are written, short matches dropped afterwards."""
    found = []
    pattern = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(pattern, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_patterns():
    rnd = random.Random(5)
    parts = ["password", "PassWd", "secret", "ſecret", "toKen", "api_key", "APIKEY", "=", ":", " = ", '"', "'", "abcdefgh", "short", "AKIA", "AKIAABCDEFGH1234", "0123456789abcdef", "é", " ", "\n", "x.y-z_/+="]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(12)))
        assert pattern_spans(text) == directly(text)


def random_key(rnd, n):
    return "".join(rnd.choices(string.ascii_letters + string.digits, k=n - 2)) + "a1"


def test_novel_strings_near_telling_words():
    rnd = random.Random(7)
    found = wrong = 0
    for _ in range(200):
        key = random_key(rnd, rnd.randrange(20, 60))
        text = f"The access credential for the client is\n  client.connect({key})\nand nothing else, {key} again."
        found += all((start, 3, start + len(key)) in secret_spans(text, DICTIONARY) for start in (m.start() for m in re.finditer(key, text)))
        name = rnd.choice("-_/").join(rnd.sample(WORDS, 3)) + str(rnd.randrange(9))
        wrong += len(secret_spans(f"The access credential for the client is in {name} here.", DICTIONARY))
        assert secret_spans(f"The number of the parcel is {key} here.", DICTIONARY) == []
    assert found >= 195 and wrong <= 2


def test_novel_strings_overlap_no_pattern_and_go_on_over_lines():
    rnd = random.Random(9)
    lines = [random_key(rnd, 64) for _ in range(12)]
    text = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n"
    assert [text[start:end] for start, _, end in secret_spans(text, DICTIONARY)] == lines
    text = f"secret: {random_key(rnd, 40)}"
    assert secret_spans(text, DICTIONARY) == [(0, 0, len(text))]


def test_dictionary_knows_names_but_no_copied_secret(spark):
    key = random_key(random.Random(1), 40)
    documents = spark.createDataFrame([(f"alpha alpha beta_name gamma {key} x1abcd",)] * 50 + [("beta",), (None,), ("",)], "text string")
    assert identifier_dictionary(documents) == b"name gamma beta alpha"
    assert identifier_dictionary(documents, words=1) == b"alpha"
    assert identifier_dictionary(documents.limit(0)) == b""


def test_odd_rows(spark):
    long = "plain words " * 100_000 + "token=abcdefgh"
    rows = [(1, None), (2, ""), (3, "é token=abcdefgh"), (3, "é token=abcdefgh"), (None, "AKIAABCDEFGH12345"), (4, long)]
    documents = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, secrets string")
    found = sorted(((r.doc_id, [tuple(s) for s in r.secrets]) for r in find_secrets(documents, b"").collect()), key=repr)
    assert found == sorted([(1, []), (2, []), (3, [("assign", 2, 16)]), (3, [("assign", 2, 16)]), (None, [("access", 0, 17)]), (4, [("assign", len(long) - 14, len(long))])], key=repr)
    assert find_secrets(documents.limit(0), DICTIONARY).collect() == []


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_whole_tables(spark, name):
    want = []
    for row in spark.read.parquet(f"{tables(name)}/documents.parquet").collect():
        found = directly(row.text or "")
        written = ",".join(f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in found)
        want.append((row.doc_id, *(sum(kind == k for _, kind, _ in found) for k in range(3)), sha256(written.encode()).hexdigest()))
    found = document_secrets(spark, tables(name)).collect()
    assert sorted((tuple(row)[:5] for row in found), key=repr) == sorted(want, key=repr)
    assert sum(row.spans != "" for row in found) >= sum(n > 0 for _, n, *_ in want)
