from collections import Counter

import pytest

from hotjoin.operators import compare


def test_rows_that_differ_in_number(spark):
    first = [(1, "a"), (1, "a"), (1, None), (None, "1"), (2, "b"), (2, "b"), (3, "c"), (None, None)]
    second = [("a", 1), (None, 1), ("1", None), ("b", 2), ("b", 2), ("b", 2), ("C", 3), (None, None)]
    a, b = spark.createDataFrame(first, "k int, v string"), spark.createDataFrame(second, "v string, k int")
    got = compare.differing_rows(a, b)
    assert Counter(map(tuple, got.collect())) == Counter([(1, "a", 2, 1), (2, "b", 2, 3), (3, "c", 1, 0), (3, "C", 0, 1)])
    assert {tuple(r) for r in compare.differences_by_key(got, "k").collect()} == {(1, 1, 0), (2, 0, 1), (3, 1, 1)}
    assert compare.differing_rows(a, a.repartition(3)).count() == 0
    assert compare.differing_rows(a.limit(0), a).count() == 6
    with pytest.raises(ValueError):
        compare.differing_rows(a, b.drop("v"))
