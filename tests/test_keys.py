"""Dense surrogate keys: the range-partitioned numbering against a plain sort."""

from hypothesis import given, settings, strategies as st

from homefeed.operators import dimensions


@settings(max_examples=15, deadline=None)
@given(keys=st.sets(st.text(min_size=0, max_size=6), min_size=0, max_size=60),
       offset=st.integers(min_value=0, max_value=1000), parts=st.integers(min_value=1, max_value=7))
def test_range_keys_match_sorted_rank(spark, keys, offset, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.sk for r in dimensions.range_keys(df, ["k"], offset, "sk", partitions=parts).collect()}
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == {k: offset + i + 1 for i, k in enumerate(ordered)}


def test_window_and_range_numbering_agree(spark):
    df = spark.range(0, 5000).selectExpr("CAST(id * 7 % 5003 AS BIGINT) AS k").distinct()
    a = {r.k: r.sk for r in dimensions.window_keys(df, ["k"], 10, "sk").collect()}
    b = {r.k: r.sk for r in dimensions.range_keys(df.repartition(13), ["k"], 10, "sk").collect()}
    assert a == b and sorted(a.values()) == list(range(11, 11 + len(a)))
