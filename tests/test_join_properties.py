from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hotjoin.operators import joins as J
from tests.helpers import bag

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
left_rows = st.lists(st.tuples(keys, st.integers(0, 3)), max_size=40)
right_rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c"])), max_size=12)
hot_lists = st.lists(st.one_of(st.none(), st.integers(0, 8)), max_size=5)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=left_rows, right=right_rows, hot=hot_lists)
def test_hybrid_joins_equal_plain_join(spark, left, right, hot):
    l = spark.createDataFrame(left, "k long, v int")
    r = spark.createDataFrame(right, "k long, w string")
    want = bag(J.shuffle_join(l, r, "k").collect())
    expected = sum(
        1 for a in left for b in right if a[0] is not None and a[0] == b[0]
    )
    assert sum(want.values()) == expected
    assert bag(J.skew_join(l, r, "k", hot).collect()) == want
    assert bag(J.auto_skew_join(l, r, "k", 2).collect()) == want
    assert bag(J.skew_anti_join(l, r, "k", hot).collect()) == bag(
        l.join(r.select("k").distinct(), "k", "left_anti").collect()
    )
