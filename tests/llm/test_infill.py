import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import tables
from tideline.llm.infill import Markers, UnitList, document_infills, infill_documents, restored, unit_widths


@given(st.lists(st.integers(1, 9), max_size=300), st.data())
def test_widths_lead_from_a_rank_to_its_code_point(widths, data):
    rank = data.draw(st.integers(0, len(widths)))
    assert UnitList(np.array(widths, dtype=np.int64)).code_points_before(rank) == sum(widths[:rank])


def test_ranks_in_a_long_list():
    widths = np.arange(100_000) % 7 + 1
    units = UnitList(widths)
    assert [units.code_points_before(rank) for rank in (0, 1, 63, 64, 65, 4096, 99_999, 100_000)] == [int(widths[:rank].sum()) for rank in (0, 1, 63, 64, 65, 4096, 99_999, 100_000)]


def directly(doc_id, text):
    """The definition, by slices of the text."""
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


ODD_TEXTS = ["", "x", "a<P>b", "<", "<S", ">M><", "é🙂́ \r\n\t\0", "𝒳" * 3000, "line\n" * 40_000, " ", "$1\\E"]


def test_outputs_of_odd_texts(spark):
    given_rows = [(i, text, "clash") for i, text in enumerate(ODD_TEXTS * 20)]
    documents = spark.createDataFrame([*given_rows, given_rows[3], (1000, None, "clash")], "doc_id long, text string, output string")
    found = infill_documents(documents).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = [(i, *directly(i, text), text) for i, text, _ in [*given_rows, given_rows[3], (1000, "", "")]]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_null_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    one, other = infill_documents(documents).collect()
    assert one == other and one.doc_id is None
    assert infill_documents(documents.limit(0)).collect() == []


def test_cuts_between_words(spark):
    text = " ab  cd e"
    assert unit_widths(text, re.compile(r"\S+")).tolist() == [5, 3, 1]
    documents = spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string")
    rows = infill_documents(documents, unit=r"\S+").filter("form != 'plain'").collect()
    assert {row.prefix_chars for row in rows} <= {0, 5, 8, 9} and {row.n for row in rows} == {3}


@pytest.mark.parametrize("markers", [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("", "a", "b"), ("a", "xay", "b")])
def test_markers_that_cannot_be_told_apart(spark, markers):
    documents = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    with pytest.raises(ValueError):
        infill_documents(documents, markers=Markers(*markers))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_digests_of_whole_tables(spark, name):
    digest = lambda text: sha256(text.encode()).hexdigest()
    texts = [(row.doc_id, row.text or "") for row in spark.read.parquet(f"{tables(name)}/documents.parquet").collect()]
    want = []
    for doc_id, text in texts:
        *numbers, output = directly(doc_id, text)
        want.append((doc_id, *numbers, digest(output), digest(text)))
    assert sorted(map(tuple, document_infills(spark, tables(name)).collect()), key=repr) == sorted(want, key=repr)
