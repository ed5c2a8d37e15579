import pytest
from pyspark.sql import functions as F

from convoy.operators.closure import ClosureDepthExceeded, reachable_pairs, simple_paths
from convoy.operators.keys import dense_number


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_dense_number_is_dense_and_follows_the_order(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"), (F.col("id") % 3).alias("g"))
    out = dense_number(df.repartition(parts), ["g", "k"], out="n", start=F.lit(1000).cast("long"))
    rows = sorted((r.n, r.g, r.k) for r in out.collect())
    assert [r[0] for r in rows] == list(range(1001, 1501))
    assert [(r[1], r[2]) for r in rows] == sorted((r[1], r[2]) for r in rows)


def test_dense_number_on_no_rows(spark):
    empty = spark.createDataFrame([], "k long")
    assert dense_number(empty, ["k"], out="n").count() == 0


def test_closures_raise_instead_of_truncating(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 8)], "a long, b long")
    with pytest.raises(ClosureDepthExceeded):
        simple_paths(chain, "a", "b", max_depth=3)
    with pytest.raises(ClosureDepthExceeded):
        reachable_pairs(chain, "a", "b", max_depth=3)
    full = reachable_pairs(chain, "a", "b")
    assert full.count() == 28 and full.agg(F.max("depth")).first()[0] == 7
