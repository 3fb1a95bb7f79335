from tests.conftest import lines_df, rows
from tideline.operators import sensors, text

# The four made-up lines of the word-count examples, spaces as shown.
WORD_LINES = ["red blue red", "Red  blue ", "", "green,"]


def test_tokens_and_counts(spark):
    lines = lines_df(spark, WORD_LINES)
    words = text.tokens(lines)
    assert [r["word"] for r in words.orderBy("seq", "pos").collect()] == ["red", "blue", "red", "Red", "", "blue", "", "green,"]
    running = text.word_count_running(words, rows_per_bucket=2).orderBy("seq", "pos")
    assert [r["n"] for r in running.collect()] == [1, 1, 2, 1, 1, 2, 2, 1]
    assert rows(text.word_count(words)) == [("", 2), ("Red", 1), ("blue", 2), ("green,", 1), ("red", 2)]
    firsts = rows(text.first_seen_words(words))
    assert firsts == [("", 2, 1), ("Red", 2, 0), ("blue", 1, 1), ("green,", 4, 0), ("red", 1, 0)]


def test_only_spaces_and_null_lines_have_no_tokens(spark):
    lines = spark.createDataFrame([(1, "   "), (2, None), (3, " a")], "seq BIGINT, value STRING")
    assert rows(text.tokens(lines)) == [(3, 0, ""), (3, 1, "a")]


# Made-up readings in arrival order: (seq, id, ts, vc).
READINGS = [(1, "a", 100, 5), (2, "a", 200, 7), (3, "b", 150, 1), (4, "a", 180, 7), (5, "a", 170, 3),
            (6, "b ", 160, None), (7, "c", 1, None)]


def readings_df(spark):
    return spark.createDataFrame(READINGS, "seq BIGINT, id STRING, ts BIGINT, vc INT")


def test_running_peak_later_arrival_wins_ties(spark):
    got = rows(sensors.sensor_peak_running(readings_df(spark), rows_per_bucket=2))
    assert got == [(1, "a", 1, 100, 5), (2, "a", 2, 200, 7), (3, "b", 3, 150, 1), (4, "a", 4, 180, 7), (5, "a", 4, 180, 7)]
    assert rows(sensors.sensor_peak(readings_df(spark))) == [("a", 4, 180, 7), ("b", 3, 150, 1)]


def test_latest_and_exports(spark):
    df = readings_df(spark)
    assert rows(sensors.sensor_latest(df)) == [("a", 5, 170, 3), ("b", 3, 150, 1), ("b ", 6, 160, None), ("c", 7, 1, None)]
    hashes = {r["field"]: r["value"] for r in sensors.hash_entries(df).collect()}
    assert hashes["a"] == '{"id":"a","ts":170,"vc":3}' and hashes["b "] == '{"id":"b ","ts":160,"vc":null}'
    assert {r["hash"] for r in sensors.hash_entries(df, "h2").collect()} == {"h2"}
    texts = dict(rows(sensors.sensor_text_lines(df)))
    assert texts[6] == "b  160 null"
    messages = sensors.topic_messages(df).collect()
    assert all(m["key"] is None for m in messages) and len(messages) == len(READINGS)


def test_store_upsert(spark):
    store = spark.createDataFrame([("a", 1, "10"), ("z", 2, "20")], "id STRING, vc BIGINT, ts STRING")
    result = sensors.sensor_store_upsert(store, readings_df(spark))
    expected = [("a", 3, "170"), ("b", 1, "150"), ("z", 2, "20")]
    assert rows(result) == expected
    # Applying the same readings again leaves the table as it is.
    assert rows(sensors.sensor_store_upsert(result, readings_df(spark))) == expected


def test_first_seen_words_with_arrival_numbers_too_wide_to_pack(spark):
    # Made-up tokens whose arrival numbers are negative or too large to share a long with the position.
    for seqs in ([-5, -5, 7], [2**61, 2**61, 2**61 + 1]):
        data = [(seqs[0], 3, "a"), (seqs[1], 1, "a"), (seqs[2], 0, "b")]
        words = spark.createDataFrame(data, "seq BIGINT, pos INT, word STRING")
        assert rows(text.first_seen_words(words)) == [("a", seqs[0], 1), ("b", seqs[2], 0)]


def test_first_seen_words_packed(spark):
    data = [(9, 2, "a"), (9, 1, "a"), (10, 0, "a"), (3, 70000, "b"), (4, 0, "b")]
    words = spark.createDataFrame(data, "seq BIGINT, pos INT, word STRING")
    assert rows(text.first_seen_words(words)) == [("a", 9, 1), ("b", 3, 70000)]


def test_peak_with_values_too_wide_to_pack(spark):
    # Made-up readings with negative arrival numbers, and with levels far apart next to huge arrival numbers.
    for data in ([(-3, "a", 1, 5), (-2, "a", 2, 5), (-1, "a", 3, 4)],
                 [(2**60, "a", 1, -(2**30)), (2**60 + 1, "a", 2, 2**30), (2**60 + 2, "a", 3, 2**30)]):
        df = spark.createDataFrame(data, "seq BIGINT, id STRING, ts BIGINT, vc INT")
        top = max(data, key=lambda r: (r[3], r[0]))
        assert rows(sensors.sensor_peak(df)) == [("a", top[0], top[2], top[3])]


def test_peak_packed_with_negative_levels(spark):
    data = [(1, "a", 10, -4), (2, "a", 20, -1), (3, "a", 30, -1), (4, "b", 40, 0), (5, "b", 50, -7)]
    df = spark.createDataFrame(data, "seq BIGINT, id STRING, ts BIGINT, vc INT")
    assert rows(sensors.sensor_peak(df)) == [("a", 3, 30, -1), ("b", 4, 40, 0)]


def test_first_places_of_any_arrival_number(spark):
    places = [(seq, pos, word) for word in "ab" for seq in (2**63 - 1, 5, -1, -(2**63)) for pos in (2**31 - 1, 0, 3)]
    for n in (12, 9, 6, 3):
        words = spark.createDataFrame([place for place in places[:n]], "seq BIGINT, pos INT, word STRING")
        assert rows(text.first_seen_words(words)) == [("a", min(places[:n])[0], 0)]


def test_first_words_are_combined_before_the_shuffle(spark):
    plan = text.first_seen_words(spark.createDataFrame([(1, 0, "a")], "seq BIGINT, pos INT, word STRING"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.rindex("HashAggregate")


def test_first_places_of_words_need_no_sort(spark):
    from pyspark.sql import functions as F

    from tideline.operators import text

    words = spark.createDataFrame([(-2, 1, "a"), (-2, 0, "b"), (2**62, 3, "b"), (2**62, 2, "c")], "seq long, pos int, word string")
    first = words.groupBy("word").agg(F.min(text.place()).alias("place"))
    assert "SortAggregate" not in first._jdf.queryExecution().toString()
    assert {tuple(r) for r in first.select("word", *text.place_columns()).collect()} == {("a", -2, 1), ("b", -2, 0), ("c", 2**62, 2)}
