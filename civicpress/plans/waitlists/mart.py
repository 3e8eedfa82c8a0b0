"""Waitlist mart with school locations and changes since the last publication."""

from datetime import datetime

from pyspark.sql import DataFrame

from civicpress.operators.columns import with_snapshot_deltas, with_data_as_of
from civicpress.operators.joins import enrich_by_name_key, join_prior_snapshot
from civicpress.plans.waitlists.staging import COUNT_COLUMNS, WAITLIST_KEYS

# Count columns tracked across publications, mapped to their names in the prior snapshot.
PRIOR_COLUMN_NAMES = {
    "current_waitlist": "prior_waitlist",
    "offers_made": "prior_offers_made",
}
CHANGE_COLUMNS = dict(
    zip(("waitlist_change", "offers_change"), PRIOR_COLUMN_NAMES.items())
)
COMPARISON_COLUMNS = (*PRIOR_COLUMN_NAMES.values(), *CHANGE_COLUMNS, "prior_data_as_of")
_LOCATION_COLUMNS = ("lat", "lng", "address", "neighborhood")


def with_prior_comparison(waitlists: DataFrame, prior: DataFrame) -> DataFrame:
    """Add ``COMPARISON_COLUMNS``: each waitlist's prior counts and the deltas from them."""
    return with_snapshot_deltas(
        join_prior_snapshot(waitlists, prior, WAITLIST_KEYS), CHANGE_COLUMNS
    )


def school_waitlists(
    waitlists: DataFrame, schools: DataFrame, prior: DataFrame, run_time: datetime
) -> DataFrame:
    """Enrich one staged export with school locations and changes since the prior snapshot.

    Waitlists with no matching directory school are dropped. A key that matches multiple schools
    or prior rows produces one row per match. ``audit_school_matches`` reports unmatched and
    ambiguous schools.
    """
    geocoded = enrich_by_name_key(
        waitlists, schools, _LOCATION_COLUMNS
    ).withColumnsRenamed({"school_name": "school", "program_name": "program"})
    with_deltas = with_prior_comparison(geocoded, prior).select(
        "school",
        "grade",
        "program",
        "program_code",
        *COUNT_COLUMNS,
        *_LOCATION_COLUMNS,
        *COMPARISON_COLUMNS
    )
    return with_data_as_of(with_deltas, run_time)
