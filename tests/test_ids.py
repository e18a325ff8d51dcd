from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeforge.operators.ids import assign_dense_ids, number_rows


def test_binary_order_ranks(spark):
    df = spark.createDataFrame([("bus:2",), ("bus:10",), ("bus:2",)], "key string")
    got = {r.key: r.id for r in assign_dense_ids(df, "key").collect()}
    assert got == {"bus:10": 1, "bus:2": 2}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet="ab:19é", min_size=1, max_size=5), min_size=1, max_size=60), st.integers(1, 7))
def test_ids_are_one_to_n_in_key_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(3)
    got = sorted((r.key, r.id) for r in assign_dense_ids(df, "key", num_partitions=parts).collect())
    expected = sorted(set(keys), key=lambda s: s.encode("utf-8"))
    assert [k for k, _ in sorted(got, key=lambda x: x[1])] == expected
    assert [i for _, i in sorted(got, key=lambda x: x[1])] == list(range(1, len(expected) + 1))


def test_ids_per_kind(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "kind string, key string")
    got = sorted(tuple(r) for r in assign_dense_ids(df, "key", by=["kind"]).collect())
    assert got == [("a", "x", 1), ("a", "y", 2), ("b", "z", 1)]


def test_ids_need_no_sort_after_the_keys_are_written(spark):
    rows = [(kind, f"{i:03d}") for kind in "ab" for i in range(50)]
    df = spark.createDataFrame(rows, "kind string, key string")
    ids = assign_dense_ids(df, "key", by=["kind"], num_partitions=3)
    assert sorted(tuple(r) for r in ids.collect()) == [(kind, key, int(key) + 1) for kind, key in rows]
    numbered = number_rows(df.repartition(4), [F.col("kind"), F.col("key").desc()], "n")
    assert [r.key for r in sorted(numbered.collect(), key=lambda r: r.n)] == [f"{i:03d}" for i in range(49, -1, -1)] * 2
    for plan in (ids, numbered):
        text = plan._jdf.queryExecution().optimizedPlan().toString()
        assert "row_number" not in text and "rank(" not in text  # only the few ranges are added up in a window
