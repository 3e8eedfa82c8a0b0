"""Business openings, closings and inspections over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last,
    when,
    xxhash64,
)

from civicpress.functions.casts import day
from civicpress.operators.aggregates import SKETCH_BITS, union_batches
from civicpress.operators.columns import evaluate_once
from civicpress.operators.filters import drop_blank, drop_nulls
from civicpress.operators.joins import SITE_KEYS, skew_join, with_site_keys
from civicpress.operators.ordering import top_n_per_group
from civicpress.plans.restaurants.staging import NEIGHBORHOOD_COLUMN, with_business_keys


def compute_monthly_churn(
    registry: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Count monthly openings, closings and active businesses per neighborhood up to ``as_of``.

    Rows with a null id or invalid dates are skipped. Events before the first month are aggregated
    into a single baseline month that seeds the running total.
    """
    parsed = evaluate_once(
        drop_nulls(registry, ["uniqueid"]),
        start=day("dba_start_date"),
        end=day("location_end_date"),
    )
    active_periods = (
        parsed.filter(
            "start IS NOT NULL AND (location_end_date IS NULL OR end >= start)"
        )
        .selectExpr(
            "uniqueid", f"{NEIGHBORHOOD_COLUMN} AS neighborhood", "start", "end"
        )
        .distinct()
    )
    first_month = f"add_months(DATE '{as_of.replace(day=1)}', {1 - months})"
    baseline = f"add_months({first_month}, -1)"
    events = active_periods.selectExpr(
        "neighborhood",
        "inline(array(struct(start AS day, 1L AS opened, 0L AS closed),"
        " struct(end AS day, 0L AS opened, 1L AS closed)))",
    ).filter("day IS NOT NULL")
    totals = (F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    upper_bound = f"add_months({first_month}, {months})"
    month_start = expr(
        f"least(greatest(trunc(day, 'month'), {baseline}), {upper_bound})"
    )
    by_month = events.groupBy("neighborhood", month_start.alias("month")).agg(*totals)
    by_neighborhood = by_month.groupBy("neighborhood").agg(
        expr("map_from_entries(collect_list((month, (opened, closed)))) AS ledger")
    )
    cumulative_window = Window.partitionBy("neighborhood").orderBy("month_start")
    return (
        by_neighborhood.selectExpr(
            "*",
            f"explode(sequence({baseline}, DATE '{as_of}', INTERVAL 1 MONTH)) AS month_start",
        )
        .selectExpr(
            "neighborhood",
            "month_start",
            "coalesce(ledger[month_start].opened, 0) AS opened",
            "coalesce(ledger[month_start].closed, 0) AS closed",
        )
        .withColumn(
            "active", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
        .filter(f"month_start >= {first_month}")
    )


def find_previous_tenants(businesses: DataFrame, registry: DataFrame) -> DataFrame:
    """For each staged business, find the last business with another name to close at its address.

    Only the first two names per address and closing date can match, so the timeline has at most
    three rows per address and day, even for skewed addresses.
    """
    closed = evaluate_once(
        drop_nulls(registry, ["location_end_date"]), day=day("location_end_date")
    ).filter("day IS NOT NULL")
    closings = (
        drop_blank(with_business_keys(closed), *SITE_KEYS)
        .groupBy("addr_key", "day", "name_key")
        .agg(F.min("dba_name").alias("dba_name"))
    )
    candidates = top_n_per_group(
        closings, ["addr_key", "day"], ["dba_name"], 2, "place"
    )
    new_tenants = with_business_keys(businesses).withColumn("day", col("opened_date"))
    timeline = union_batches(
        candidates.selectExpr(
            "addr_key", "day", "place", "(name_key, dba_name, day) AS tenant"
        ),
        drop_blank(new_tenants, "addr_key")
        .selectExpr("addr_key", "day", "0 AS place")
        .distinct(),
    )

    preceding_rows = (
        Window.partitionBy("addr_key")
        .orderBy("day", desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replaced_tenant = when(col("tenant.name_key") != col("last.name_key"), col("last"))
    openings = (
        timeline.withColumn(
            "last", last("tenant", ignorenulls=True).over(preceding_rows)
        )
        .withColumn(
            "last_of_other_name",
            last(replaced_tenant, ignorenulls=True).over(preceding_rows),
        )
        .filter("tenant IS NULL")
    )
    return (
        skew_join(new_tenants, openings, ["addr_key", "day"], "left")
        .withColumn(
            "previous", expr("if(last.name_key = name_key, last_of_other_name, last)")
        )
        .selectExpr(
            "uniqueid",
            "dba_name",
            "opened_date",
            "previous.dba_name AS previous_name",
            "previous.day AS previous_closed",
            "datediff(opened_date, previous.day) AS vacant_days",
        )
    )


def estimate_rolling_inspected_sites(
    inspections: DataFrame, start_date: date, end_date: date, window_days: int = 30
) -> DataFrame:
    """Compute daily rolling counts of staged inspections and approximate distinct sites.

    Each window covers a date and the ``window_days`` days before it. One HyperLogLog sketch is
    built per day, so windows merge sketches instead of reaggregating rows.
    """
    keyed = with_site_keys(inspections, "business_name", "business_address")
    daily = (
        drop_nulls(keyed, SITE_KEYS)
        .groupBy("inspection_date")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(*SITE_KEYS), SKETCH_BITS).alias("sites"),
        )
    )
    windowed = daily.selectExpr(
        f"explode(sequence(inspection_date, inspection_date + {window_days})) AS as_of",
        "rows",
        "sites",
    ).filter(f"as_of BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
    date_spine = inspections.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).selectExpr(f"DATE '{start_date}' + int(id) AS as_of", "0L AS rows")
    return (
        union_batches(windowed, date_spine)
        .groupBy("as_of")
        .agg(
            F.sum("rows").alias("inspection_rows"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("approx_sites"),
        )
    )
