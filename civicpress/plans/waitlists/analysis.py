"""Waitlist demand rollups and diffs between exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civicpress.operators.aggregates import rollup_with_totals
from civicpress.operators.joins import skew_join
from civicpress.operators.merges import join_snapshots
from civicpress.plans.waitlists.mart import PRIOR_COLUMN_NAMES
from civicpress.plans.waitlists.staging import (
    WAITLIST_KEYS,
    get_latest_export,
    build_weekly_snapshots,
)


def diff_last_two_exports(sheet: DataFrame) -> DataFrame:
    """Return the waitlists added, removed or changed in the latest export."""
    latest_exported_at = sheet.agg(F.max("exported_at")).scalar()
    previous_export = get_latest_export(
        sheet.filter(col("exported_at") < latest_exported_at)
    )
    joined = join_snapshots(
        build_weekly_snapshots(previous_export),
        build_weekly_snapshots(get_latest_export(sheet)),
        WAITLIST_KEYS,
        [*PRIOR_COLUMN_NAMES],
    )
    return joined.filter("NOT old <=> new").selectExpr(
        *WAITLIST_KEYS,
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END
           AS change""",
        "old.current_waitlist AS old_waitlist",
        "new.current_waitlist AS new_waitlist",
        "old.offers_made AS old_offers",
        "new.offers_made AS new_offers",
    )


def build_demand_rollup(snapshots: DataFrame, schools: DataFrame) -> DataFrame:
    """Sum waitlist and offer counts by neighborhood and grade, with subtotals.

    ``snapshots`` must include the ``name_key`` join key.
    """
    neighborhoods = schools.groupBy("name_key").agg(
        F.min("neighborhood").alias("neighborhood")
    )
    totals = rollup_with_totals(
        skew_join(snapshots, neighborhoods, ["name_key"]),
        [["neighborhood", "grade"], ["neighborhood"]],
        F.sum("current_waitlist").alias("waiting"),
        F.sum("offers_made").alias("offers"),
    )
    return totals.selectExpr(
        "CASE grouping_id WHEN 0 THEN 'grade' WHEN 1 THEN 'neighborhood' ELSE 'all' END AS level",
        "neighborhood",
        "grade",
        "rows AS lists",
        "waiting",
        "offers",
        "try_divide(waiting, offers) AS waiting_per_offer",
    )
