"""Literal edge cases for the column functions and the small operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newswire.functions import codec, timestamps, transliterate
from newswire.operators import cursor, dedup, messages, shape
from newswire.spec import ColumnRoles


def one(spark, col_fn, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(col_fn(F.col("x")).alias("y")).first().y


def test_timestamp_offsets_and_bad_text(spark):
    parse = timestamps.parse_feed_timestamp
    assert one(spark, parse, "Mon, 03 Jun 2024 07:30:00 +0800") == dt.datetime(2024, 6, 2, 23, 30)
    assert one(spark, timestamps.publication_date, "Mon, 03 Jun 2024 07:30:00 +0800") == dt.date(2024, 6, 2)
    for text in ["Mon, 03 Jun 2024 07:30:00 +08:00", "3 Jun 2024 07:30:00 +0800", "  Mon, 03 Jun 2024 07:30:00 +0800\n"]:
        assert one(spark, parse, text) == dt.datetime(2024, 6, 2, 23, 30)
    for text in ["Mon, 03 Jun 2024 07:30:00 Z", "Mon, 03 Jun 2024 07:30:00 GMT", "Mon, 03 Jun 2024 07:30:00 UTC"]:
        assert one(spark, parse, text) == dt.datetime(2024, 6, 3, 7, 30)
    assert one(spark, parse, "Tue, 04 Jun 2024 07:30:00 -0500") == dt.datetime(2024, 6, 4, 12, 30)
    for bad in ["Sat, 31 Feb 2024 07:30:00 +0800", "2024-06-03T07:30:00+08:00", "junk", "", "12345", None]:
        assert one(spark, parse, bad) is None


def test_cursor_date_steps_back_over_month_ends(spark):
    d = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2025, 1, 1),)], "x date")
    out = d.select(timestamps.prior_day("x").alias("p"), timestamps.iso_date_text(timestamps.prior_day("x")).alias("t"))
    assert [tuple(r) for r in out.collect()] == [(dt.date(2024, 2, 29), "2024-02-29"), (dt.date(2024, 12, 31), "2024-12-31")]


def test_latin_transliteration(spark):
    assert one(spark, transliterate.ascii_latin, "Straße") == "Strasse"
    assert one(spark, transliterate.ascii_latin, "ñ é İ ọ Æ þ Þ — ł") == "n e I o AE th Th -- l"
    assert one(spark, transliterate.ascii_latin, "plain ASCII, kept  as is") == "plain ASCII, kept  as is"


def test_any_script_transliteration_laws(spark):
    def ascii_any(c):
        return transliterate.ascii_any(spark, c)

    beijing = one(spark, ascii_any, "北京")
    assert beijing.replace(" ", "").lower() == "beijing"
    assert one(spark, ascii_any, "市场").replace(" ", "").lower() == "shichang"
    assert one(spark, ascii_any, "Straße café") == "Strasse cafe"
    emoji = one(spark, ascii_any, "up 📈 €")
    assert emoji.isascii() and emoji.startswith("up")
    for text in ["Łódź — 北京 📈", "தமிழ் Привет", "  "]:
        once = one(spark, ascii_any, text)
        assert once.isascii()
        assert one(spark, ascii_any, once) == once


def test_normalize_blanks_empty_and_keeps_white_space(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "café")], "k int, t string")
    out = {r.k: r.t for r in shape.normalize_columns(df, ["t"]).collect()}
    assert out == {1: None, 2: None, 3: " ", 4: "cafe"}
    latin = {r.k: r.t for r in shape.normalize_columns(df, ["t"], script="latin").collect()}
    assert latin == out


def test_keep_columns_fills_absent_and_drops_others(spark):
    df = spark.createDataFrame([("1", "", "x")], "id string, title string, author string")
    out = shape.keep_columns(df, ["id", "title", "link"])
    assert out.columns == ["id", "title", "link"]
    assert tuple(out.first()) == ("1", "", None)


def test_flatten_and_expand_nested_struct(spark):
    ddl = "d struct<a: int, b: struct<c: int, e: struct<f: int>>, l: array<int>>, d_a int"
    df = spark.createDataFrame([((1, (2, (3,)), [4]), 9), (None, 8)], ddl)
    flat = shape.flatten_struct(df, "d")
    assert flat.columns == ["d_a", "d_b_c", "d_b_e_f", "d_l"]
    assert [tuple(r) for r in flat.collect()] == [(1, 2, 3, [4]), (None, None, None, None)]
    expanded = shape.expand_columns(df, ["d"])
    assert expanded.columns == ["d", "d_a", "d_b_c", "d_b_e_f", "d_l"]
    assert expanded.collect()[1].d_a is None


def test_transform_column_in_two_lists_appears_once(spark):
    df = spark.createDataFrame([("1", "Crème", "x")], "id string, title string, junk string")
    roles = ColumnRoles(keep=("id", "title"), normalize=("title",))
    out = shape.transform_entries(df, roles)
    assert out.columns == ["id", "title"]
    assert tuple(out.first()) == ("1", "Creme")


def test_incremental_filter_is_strict_and_lets_undated_pass(spark):
    rows = [("a", "Sat, 01 Jun 2024 10:00:00 +0000"), ("b", "Sun, 02 Jun 2024 10:00:00 +0000"),
            ("c", "Mon, 03 Jun 2024 10:00:00 +0000"), ("d", None)]
    df = spark.createDataFrame(rows, "id string, published string")
    kept = {r.id for r in cursor.incremental_filter(df, dt.date(2024, 6, 2)).collect()}
    assert kept == {"c", "d"}
    assert cursor.incremental_filter(df, None).count() == 4


def test_high_water_mark_steps_back_a_day(spark):
    rows = [(1, "Sat, 10 Feb 2024 10:00:00 +0000"), (1, "Fri, 01 Mar 2024 10:00:00 +0000"), (2, "junk")]
    df = spark.createDataFrame(rows, "feed_id long, published string")
    assert [tuple(r) for r in cursor.high_water_mark(df).collect()] == [(1, dt.date(2024, 2, 29))]


def test_dedup_last_wins_keeps_whole_last_row(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "a", None)], "seq long, id string, v string")
    out = sorted(tuple(r) for r in dedup.dedup_last_wins(df).collect())
    assert out == [(2, "b", "y"), (3, "a", None)]


def test_anti_join_passes_null_and_repeated_keys(spark):
    batch = spark.createDataFrame([("a",), (None,), ("z",), ("z",)], "id string")
    target = spark.createDataFrame([("a",)], "id string")
    out = sorted((r.id for r in dedup.new_rows_anti_join(batch, target).collect()), key=str)
    assert out == [None, "z", "z"]


def test_json_codec_round_trip_and_nulls(spark):
    df = spark.createDataFrame([("é", None)], "a string, b string")
    encoded = df.select(codec.json_encode(["a", "b"]).alias("v")).first().v
    assert bytes(encoded).decode("utf-8").replace(" ", "") in ('{"a":"é","b":null}', '{"a":"\\u00e9","b":null}')
    back = spark.createDataFrame([(bytes(encoded),)], "v binary").select(codec.json_decode("v", ["a", "b"]).alias("r"))
    assert tuple(back.first().r) == ("é", None)


def test_json_decode_permissive_rules(spark):
    # Invented message payloads for the test.
    payloads = [
        b'{"id":7,"title":{"x": [1, 2]},"z":1}',
        b'{bad', b'', None, b'null', b'[{"id":"a"}]', b'{"id":"a"} trailing', b'{"ID":"a"}', b'{"id":null}',
        b'\xff\xfe{"id":"b"}', b'{"title":"no id"}', b'{"id":"a"}]', b'{"id":"a"}{"id":"b"}', b'{"a":1}, {"b":2}',
        b'{"id":"a"}] [{"id":"b"}', b'{"id":"a"},{}]{}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)],
                               "offset long, value binary").withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
    out = {r.offset: r for r in messages.decode_messages(df).collect()}
    assert (out[0].id, out[0].title) == ("7", '{"x":[1,2]}') and out[0].reject_reason is None
    for i in (1, 2, 3, 4, 5, 6, 9, 11, 12, 13, 14, 15):
        assert out[i].reject_reason == "malformed" and out[i].id is None
    for i in (7, 8, 10):
        assert out[i].reject_reason == "no_id"


def test_lookup_of_new_rows_matches_plain_anti_join(spark):
    batch = spark.createDataFrame([("a", 1), (None, 2), ("z", 3), ("z", 4), ("q", 5)], "id string, n int")
    target = spark.createDataFrame([("a",), ("q",), (None,)], "id string")
    plain = sorted((tuple(r) for r in dedup.new_rows_anti_join(batch, target).collect()), key=repr)
    got = dedup.new_rows_by_lookup(batch, target, "id").collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain
    assert plain == sorted([(None, 2), ("z", 3), ("z", 4)], key=repr)


def test_any_script_laws_on_all_titles(spark):
    import os

    from newswire.plans import entries

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    anyscript = {r.title: r.ascii_title for r in entries.transliterate_any_script(spark, folder).collect()}
    latin = {r.title: r.ascii_title for r in entries.transliterate_latin(spark, folder).collect()}
    assert all(v.isascii() for v in anyscript.values())
    assert all(anyscript[t] == t for t in anyscript if t.isascii())
    assert all(anyscript[t] == v for t, v in latin.items())
    again = spark.createDataFrame([(v,) for v in anyscript.values()], "x string")
    twice = again.select(F.col("x"), transliterate.ascii_any(spark, "x").alias("y")).collect()
    assert all(r.x == r.y for r in twice)


def test_letters_beyond_the_basic_plane_are_spelt(spark):
    from newswire.functions.transliterate import any_script_table

    table = any_script_table(spark)
    assert (table[ord("𡃂")], table[ord("𠮟")]) == ("xie", "chi")


def test_an_unknown_weekday_is_no_date(spark):
    from newswire.functions.timestamps import parse_feed_timestamp

    days = ["Mon", "Tuesday", "THU", "Foo", "Monkey"]
    rows = spark.createDataFrame([(f"{d}, 03 Jun 2024 10:00:00 +0000",) for d in days], "x string")
    assert [r[0] is not None for r in rows.select(parse_feed_timestamp("x")).collect()] == [True, True, True, False, False]
