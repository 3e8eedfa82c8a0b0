"""Tests that check physical plans for performance problems small inputs would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpress.operators.joins import skew_join
from civicpress.plans.disclosures.queries import current_holdings, disclosure_holdings
from civicpress.plans.postings.queries import city_jobs
from civicpress.plans.postings.staging import get_board_fetches
from civicpress.plans.restaurants.queries import open_restaurants
from civicpress.plans.waitlists.queries import school_waitlists
from civicpress.session import session_conf
from civicpress.sources.tables import RawTables
from tests.support import sum_plan_metric

# Simulate a cluster workload, where no table is small enough to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
    "spark.sql.debug.maxToStringFields": "1000",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with session_conf(spark, LARGE_TABLE_CONF):
        yield explain


@pytest.mark.parametrize(
    "mart",
    [
        open_restaurants,
        school_waitlists,
        city_jobs,
        disclosure_holdings,
        current_holdings,
    ],
    ids=lambda mart: mart.__name__,
)
def test_marts_avoid_python_udfs_cross_joins_broadcasts_and_windows(
    spark, tiny_dir, plan_of, mart
):
    plan = plan_of(mart(spark, tiny_dir))
    assert not re.findall(
        r"\w*(?:Python|InArrow|InPandas|Cartesian|Broadcast|Window)\w*", plan
    )


def test_restaurant_scans_use_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, plan_of
):
    plan = plan_of(open_restaurants(spark, tiny_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan))
    assert "IsNull(location_end_date)" in pushed_filters
    assert "StringStartsWith(self_reported_naics_code,722)" in pushed_filters
    assert "GreaterThanOrEqual(inspection_date,2023-06-24)" in pushed_filters
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "business_zip" not in read_schemas and "loaded_at" not in read_schemas


def test_holdings_shuffle_once_and_parse_json_once(spark, tiny_dir, plan_of):
    holdings = disclosure_holdings(spark, tiny_dir)
    assert plan_of(holdings).count("Exchange") == 1
    assert plan_of(holdings, "formatted").count("StructField(refused") == 1


def test_only_duplicate_page_bodies_are_shuffled(spark, sample_dir):
    pages = RawTables(spark, sample_dir)["posting_pages"]
    duplicate_count = (
        pages.groupBy(*pages.columns)
        .count()
        .where("count > 1")
        .agg(F.sum("count"))
        .first()[0]
    )
    fetches = get_board_fetches(pages)
    records = fetches.records(fetches.complete(), "id string")
    shuffled_count = sum_plan_metric(records, "Exchange", "shuffleRecordsWritten")
    assert 0 < shuffled_count <= duplicate_count < pages.count() / 5


def test_materialized_records_are_not_reparsed(spark, tiny_dir, plan_of):
    fetches = get_board_fetches(
        RawTables(spark, tiny_dir)["posting_pages"], "id string"
    )
    assert "from_json" not in plan_of(fetches.records(fetches.complete(), "id string"))


def test_skew_join_lets_aqe_split_skewed_partitions(spark, plan_of):
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, -1, id) AS key"
    )
    with session_conf(spark, small_partition_conf):
        joined = skew_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in plan_of(joined)
