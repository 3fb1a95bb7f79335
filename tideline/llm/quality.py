"""Quality rules for documents: too short, repetitive, or mostly lines that a host repeats everywhere.

Lines are normalised and hashed, and for each line of a host its distinct
documents are counted; documents with one text count once. Lines above the limit
are removed, and a document that loses most of its words is rejected. A host's
near copies count one by one, so a host with many of them is best cleaned of
near copies first.

Everything is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import WORD_GAP, stored, table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: A line is removed when more than this many distinct documents of a host have it.
LINE_LIMIT = 100
#: A document is rejected when it keeps a smaller share of its words.
LEAST_LEFT_PERCENT = 50

GAPS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"


def _bound(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns, each computed once per row.

    The generator keeps the optimiser from copying them into every expression
    that uses them, lambda bodies included.
    """
    return df.select("*", F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items())))))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(GAPS))


def _text_measures(text: Column, words: Column, lines: Column, ordered: Column, bits: Column) -> Column:
    window = lambda x: F.call_function("shiftright", x, bits)
    twice = F.filter(ordered, lambda x, k: (F.coalesce(window(F.get(ordered, k - 1)) == window(x), F.lit(False))) | F.coalesce(window(F.get(ordered, k + 1)) == window(x), F.lit(False)))
    places = F.sort_array(F.transform(twice, lambda x: (x - F.call_function("shiftleft", window(x), bits)).cast("int")))
    # Windows of three words that start at these places, overlaps counted once.
    covered = F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n")))["n"]
    return F.struct(
        F.when(F.get(words, F.lit(0)) == "", 0).otherwise(F.size(words)).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )


def text_measures(documents: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``documents`` with ``measures`` (counts of words, characters in words, symbols, repeated lines and words in repeated three-word windows) and ``lines`` (hash and length of each line with a word)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = _bound(documents, _words=F.split(_trimmed(text), WORD_GAP), _lines=F.filter(F.split(text, "\n"), lambda line: _trimmed(line) != ""))
    split = _bound(split, _bits=F.length(F.bin(F.size("_words").cast("long"))))
    # A window's hash, with its place in the low bits: equal windows are neighbours in order.
    rest = lambda n: F.slice("_words", n, F.greatest(F.size("_words") - 2, F.lit(0)))
    pairs = F.zip_with(rest(1), rest(2), lambda a, b: F.xxhash64(a, b))
    numbered = F.transform(F.zip_with(pairs, rest(3), lambda pair, c: F.xxhash64(pair, c)), lambda w, i: F.call_function("shiftleft", w, F.col("_bits")).bitwiseOR(i.cast("long")))
    ordered = _bound(_bound(split, _windows=numbered), _ordered=F.sort_array("_windows"))
    lines = F.transform("_lines", lambda line: F.struct(_line_hash(line).alias("line"), F.length(line).alias("chars")))
    return _bound(ordered, measures=_text_measures(text, *map(F.col, ("_words", "_lines", "_ordered", "_bits"))), lines=lines).drop("_words", "_lines", "_bits", "_windows", "_ordered")


def base_failed(measures: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (measures["n_words"] < LEAST_WORDS) | (100 * measures["n_repeat_words"] > MOST_REPEATED_PERCENT * measures["n_words"])


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ in case, digits and white space at the ends alone."""
    plain = F.lower(_trimmed(line))
    return F.xxhash64(F.when(plain.rlike("[0-9]"), F.translate(plain, "123456789", "000000000")).otherwise(plain))


def frequent_lines(measured: DataFrame, *, limit: int = LINE_LIMIT) -> DataFrame:
    """(host, line): the lines of (host, lines, text_key) that more than ``limit`` distinct documents of a host have. Rows without a host are one host."""
    entries = measured.select("host", "text_key", F.explode("lines.line").alias("line")).distinct()
    return entries.groupBy("host", "line").count().filter(F.col("count") > limit).select("host", "line")


def quality_verdicts(documents: DataFrame, *, limit: int = LINE_LIMIT, host_col: str = "source", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document, without its text: the columns ``keep``, ``measures``, ``removed_lines`` (hashes) and ``kept``.

    ``text_key`` is the same for rows with equal host and text, which are
    judged alike. A null or empty text has no words and is rejected.
    """
    own = documents.select(*keep, F.col(host_col).alias("host"), F.xxhash64(host_col, text_col).alias("text_key"), F.col(text_col).alias("_text"))
    measured = stored(text_measures(own, text_col="_text").drop("_text"), "measured")
    frequent = frequent_lines(measured, limit=limit).select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    entries = measured.select("text_key", "host", F.inline("lines")).groupBy("text_key", "host", "line").agg(F.max("chars").alias("chars"), F.count("*").alias("n"))
    copies = measured.groupBy("text_key").agg(F.count("*").alias("copies"))
    hits = entries.join(frequent, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")))
    lost = hits.groupBy("text_key").agg(F.collect_set("line").alias("removed_lines"), F.sum(F.col("chars") * F.col("n")).alias("_lost")).join(copies, "text_key")
    share = F.col("_lost") / F.col("copies") / F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["chars"])
    depleted = F.coalesce(100 * (1 - share) < LEAST_LEFT_PERCENT, F.lit(False))
    judged = measured.join(lost, "text_key", "left").withColumn("kept", ~base_failed(F.col("measures")) & ~depleted)
    return judged.select(*keep, "text_key", "measures", "removed_lines", "kept")


def clean_documents(documents: DataFrame, *, limit: int = LINE_LIMIT, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents that the rules keep, without the lines that their host repeats everywhere.

    Null and empty texts have no words and go. Repeated rows are judged alike
    and all stay or all go. Other columns stay as they are.
    """
    verdicts = quality_verdicts(documents, limit=limit, host_col=host_col, text_col=text_col).filter("kept").groupBy("text_key").agg(F.first("removed_lines").alias("_removed_lines"))
    kept = documents.withColumn("_text_key", F.xxhash64(host_col, text_col)).join(verdicts.withColumnRenamed("text_key", "_text_key"), "_text_key")
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda line: (_trimmed(line) == "") | ~F.array_contains("_removed_lines", _line_hash(line)))
    cleaned = F.when(F.col("_removed_lines").isNull(), F.col(text_col)).otherwise(F.array_join(lines, "\n"))
    return kept.withColumn(text_col, cleaned).select(documents.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    verdicts = quality_verdicts(table(spark, folder, "documents"), keep=("doc_id",))
    return verdicts.select("doc_id", "measures.*", base_failed(F.col("measures")).alias("base_failed"), "kept")
