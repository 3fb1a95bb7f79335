import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tideline.llm.quality import clean_documents, quality_verdicts
from tideline.llm.toxicity import Lexicon, Trie, learn_toxicity, quoted_words, toxicity_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n ", "a b c a b c", "x\n x\nx\n\ny $5 | <é>", "w " * 2000, " a b 😀\n😀"]


def test_text_measures(spark):
    documents = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(ODD)] + [(None, "a", None, 1)], "doc_id long, text string, source string, lines int")
    found = {r.doc_id: r.measures for r in quality_verdicts(documents, keep=("doc_id",)).collect()}
    for i, text in enumerate(ODD):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)} if len(words) < 100 else range(len(words))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert tuple(found[i]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
    assert quality_verdicts(documents.limit(0)).collect() == []


def test_lines_that_a_host_repeats_everywhere(spark):
    letter = "abcdefghijklmnopqrstuvwxyzäöüßéèêçñíóúàâîôûëïøåæœðþ".__getitem__
    body = lambda i: "\n".join(" ".join(letter(i) + letter(k) + letter(j) for j in range(30)) for k in range(2))
    notice = "All rights reserved 2024"
    rows = [(i, f"{body(i)}\n{notice}\n", "a") for i in range(20)] + [(100 + i, body(30), "a") for i in range(20)]
    rows += [(200, "\n".join(f"{notice} {notice} {k % 10}" for k in range(30)), "b")]
    kept = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), limit=10).collect()}
    assert all(kept[i] == body(i) + "\n" for i in range(20))  # the notice goes
    assert all(kept[100 + i] == body(30) for i in range(20))  # lines of copies stay
    assert 200 not in kept


def test_lines_count_once_per_document(spark):
    words = lambda *key: " ".join("".join(chr(97 + (7 * x + j * j + 3 * j) % 26) for x in (*key, j)) + chr(97 + j) for j in range(20))
    footer = "Terms of use\nPrivacy and cookies\nContact the editors"
    body = lambda i: "\n".join(words(i, k) for k in range(4))
    rows = [(i, f"{body(i)}\n{footer}", "a") for i in range(20)]
    # One long document that has a line between ever new neighbours.
    long = "\n".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)} {words(k, k // 26, 5)}\nThe chorus" for k in range(30))
    rows.append((100, long, "b"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    removed = {r.doc_id: r.removed_lines for r in quality_verdicts(documents, limit=10, keep=("doc_id",)).collect()}
    assert all(len(removed[i]) == 3 for i in range(20)) and removed[100] is None


def test_documents_that_share_most_of_their_text_are_counted_one_by_one(spark):
    """150 invented documents of one host share 20 lines of 20 words and have 12 words of their own."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    shared = "\n".join(" ".join(word() for _ in range(20)) for _ in range(20))
    rows = [(i, "host", shared + "\n" + " ".join(word() for _ in range(12)), "x", "y") for i in range(150)]
    rows += [(1000 + i, "other", rows[0][2], "x", "y") for i in range(150)]  # copies of one text count once
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, text_key string, line string")
    assert sorted(row.doc_id for row in quality_verdicts(documents, keep=("doc_id",)).filter("kept").collect()) == list(range(1000, 1150))
    cleaned = clean_documents(documents)
    assert cleaned.columns == documents.columns and {row.doc_id for row in cleaned.collect()} == set(range(1000, 1150))
    assert quality_verdicts(documents, limit=150).filter("kept").count() == 300


def test_apostrophes_are_no_quotation_marks():
    words = lambda text: "".join("x" if inside else "-" for inside in quoted_words(text.split()))
    assert words("you’re an idiot and you don’t know it") == "--------"
    assert words("the dogs’ owner said ‘it isn’t mine’, then left") == "----xxx--"
    assert words('"one" two "three four." five') == "x-xx-"
    assert words("« no » „so“ “so” “never closed " + "a " * 50 + "end”") == "xxxxx" + "-" * 53
    assert words('" alone \' "') == "xxxx"


def test_trie_finds_misspelled_terms():
    trie = Trie({"idiot$": 2.0, "mor$": 1.0, "scumb": 3.0})
    assert [trie.find(w) for w in ("idiot", "scumbag")] == [(2.0, 0), (3.0, 0)]
    assert {trie.find(w) for w in ("idiott", "idot", "1diot", "idiat", "xidiot")} == {(2.0, 1)}
    assert [trie.find(w) for w in ("idoit", "id", "more", "", "thing")] == [None] * 5


def test_quoted_terms_count_apart():
    lexicon = Lexicon({"idiot$": 2.0})
    earnest, quoted = lexicon.features("you are an idiot and so on"), lexicon.features('he said "what an idiot" to them')
    assert earnest[0] > 0 == earnest[1] and quoted[1] > 0 == quoted[0]


def test_toxicity_of_documents_not_learnt_from(spark):
    text = lambda i: " ".join(f"w{(i * 7 + k * k) % 90}" for k in range(40)) + (" you vermin" if i % 3 == 0 else "")
    documents = spark.createDataFrame([(i, text(i), 1.0) for i in range(300)] + [(900, None, 1.0), (None, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(900, None)], "doc_id long, toxic int")
    model = learn_toxicity(documents, labels, F.col("doc_id") % 5 != 0)
    scores = {r.doc_id: r.score for r in toxicity_scores(documents, model).collect()}
    assert len(scores) == 302 and all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(0, 300, 5)) and scores[900] < 0.5
    assert toxicity_scores(documents.limit(0), model).collect() == []
