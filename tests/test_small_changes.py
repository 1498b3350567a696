"""Test the Bloom filtering and partitioning that limit data movement in small upserts."""

from pyspark.sql.functions import expr, lit

from shelfcast.operators.joins import split_by_bloom_filter
from shelfcast.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows


def test_bloom_filter_split_preserves_all_rows_and_matches(spark):
    df = spark.range(5_000).selectExpr("nullif(id, 0) AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("key IS NULL OR key < 10"), ["key"]
    )
    assert_same_rows(candidates_df, [(key,) for key in (None, *range(1, 10))])
    assert unmatched_df.count() == 4_990


def test_keyed_table_lists_partitions_and_reads_subsequent_upserts(spark, tmp_path):
    df = spark.range(6, numPartitions=1).selectExpr("id AS key", "0 AS value")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["key"], expr("key DIV 2"))
    table.upsert(df.filter("key < 4"))
    assert table.parts() == {"0", "1"}
    table.upsert(df.filter("key >= 3").withColumn("value", lit(1)))
    assert_same_rows(table.read(), [(key, int(key >= 3)) for key in range(6)])
