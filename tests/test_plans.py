"""Physical plan shape and properties that must hold for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newswire.functions import codec
from newswire.operators import dedup, shape
from newswire.plans import entries, messages
from newswire.spec import ColumnRoles

from .conftest import tables_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_anti_join_reads_only_the_target_key(spark):
    plan = plan_text(messages.new_rows_anti_join(spark, tables_dir("sf0.01")))
    target_scans = [line for line in plan.splitlines() if "stored_articles" in line]
    assert target_scans and all("ReadSchema: struct<id:string>" in line for line in target_scans)


def test_last_copy_dedup_shuffles_once_after_a_partial_limit(spark):
    plan = plan_text(entries.dedup_last_wins(spark, tables_dir("sf0.01")))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latin_only_shaping_has_no_python_node(spark):
    df = spark.read.parquet(f"{tables_dir('sf0.01')}/raw_entries.parquet")
    roles = ColumnRoles(normalize=("title",), expand=("meta",))
    plan = plan_text(shape.transform_entries(df, roles, script="latin"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cursor_filter_parses_each_date_once(spark):
    plan = plan_text(entries.incremental_filter_per_feed(spark, tables_dir("sf0.01")))
    # One validity test and one rewrite of the trimmed text, nothing repeated.
    assert plan.count("RLIKE(trim(published") == 1
    assert plan.count("regexp_replace(regexp_replace(trim(published") == 1


texts = st.one_of(st.none(), st.text(max_size=20))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=20))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    encoded = df.select("a", "b", codec.json_encode(["a", "b"]).alias("v"))
    back = encoded.select("a", "b", codec.json_decode("v", ["a", "b"]).alias("r")).collect()
    assert all((r.a, r.b) == (r.r.a, r.r.b) for r in back)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), min_size=1, max_size=30),
       st.integers(1, 7))
def test_last_copy_ignores_partitioning(spark, keys, parts):
    rows = [(i, k, v) for i, (k, v) in enumerate(keys)]
    df = spark.createDataFrame(rows, "seq long, id string, v int")
    one = sorted((tuple(r) for r in dedup.dedup_last_wins(df.coalesce(1)).collect()), key=repr)
    many = sorted((tuple(r) for r in dedup.dedup_last_wins(df.repartition(parts)).collect()), key=repr)
    want = {}
    for seq, k, v in rows:
        want[k] = (seq, k, v)
    assert one == many == sorted(want.values(), key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=25))
def test_any_script_transliteration_is_ascii_and_idempotent(spark, texts):
    from newswire.functions.transliterate import ascii_any

    df = spark.createDataFrame([(t,) for t in texts], "x string")
    once = df.select("x", ascii_any(spark, "x").alias("y"))
    rows = once.select("x", "y", ascii_any(spark, "y").alias("z")).collect()
    for r in rows:
        assert r.y.isascii() and r.z == r.y
        if r.x.isascii():
            assert r.y == r.x


def test_rejects_are_written_then_read_back(spark):
    files = messages.reject_bad_messages(spark, tables_dir("sf0.01")).inputFiles()
    assert files and not any("topic_messages" in f for f in files)


def test_a_payload_is_parsed_once_even_behind_a_filter(spark):
    plan = messages.earliest_message_per_key(spark, tables_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
