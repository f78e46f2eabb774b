"""Options of table reads.  No database is run here."""

from paylens.sources.tables import database_options, spread


def test_database_reads_keep_times_without_a_zone_and_can_be_split():
    split = {"partitionColumn": "id", "lowerBound": "1", "upperBound": "1000", "numPartitions": "8"}
    assert database_options("jdbc:postgresql://host/db", "transactions", **split) == {
        "url": "jdbc:postgresql://host/db", "dbtable": "transactions", "preferTimestampNTZ": "true", **split,
    }
    assert database_options("u", "t", preferTimestampNTZ="false")["preferTimestampNTZ"] == "false"


def test_large_splits_are_spread_over_tasks_of_bounded_size(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 500_000 * cores, 1, cores)).rdd.getNumPartitions() == 2 * cores
    assert spread(spark.range(0, 100, 1, 2 * cores)).rdd.getNumPartitions() == 2 * cores
    # Slightly more rows than one round of tasks takes are dealt over two full rounds.
    assert spread(spark.range(0, 260_000 * cores, 1, 1)).rdd.getNumPartitions() == 2 * cores
    assert spread(spark.range(0, 100, 1, 1), 260_000 * cores).rdd.getNumPartitions() == 2 * cores
