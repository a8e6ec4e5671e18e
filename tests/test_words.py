def test_global_positions_across_many_partitions(spark):
    from pyspark.sql import functions as F
    from tallyflow.operators.ranking import global_positions

    df = spark.range(0, 1000, 1, 7).withColumn("k", (F.col("id") * 37) % 101)
    got = global_positions(df, [F.col("k").desc(), F.col("id")]).toPandas()
    got = got.sort_values("pos")
    assert list(got["pos"]) == list(range(1, 1001))
    exp = sorted(range(1000), key=lambda i: (-(i * 37 % 101), i))
    assert list(got["id"]) == exp
