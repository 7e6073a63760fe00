"""Small inputs are spread over the cores; inputs with many partitions are left alone."""

from presslab.operators.partitioning import spread


def test_small_input_is_spread(spark):
    target = spark.sparkContext.defaultParallelism * 2
    small = spark.range(100).coalesce(1)
    assert spread(small).rdd.getNumPartitions() == target
    assert sorted(r[0] for r in spread(small).collect()) == list(range(100))


def test_many_partitions_untouched(spark):
    many = spark.range(1000).repartition(spark.sparkContext.defaultParallelism * 3)
    assert spread(many) is many
