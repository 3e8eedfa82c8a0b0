"""Evaluate entity resolution of officials against clerk-labelled pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicpress.learning.cross_fitting import classification_quality
from civicpress.learning.filer_identities import (
    STATEMENT_KEY,
    resolve_identities,
    with_official_id,
)
from civicpress.sinks.snapshots import materialize
from civicpress.storage import ScratchTables
from civicpress.workspace import Workspace

NAME = "identity_reviews"


def compare_identities(
    typed_items: DataFrame, reviews: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each reviewed pair of filings with ``resolved_alike`` and ``is_disputed`` flags.

    A pair is disputed when the clerk and ``resolve_identities`` disagree. Both flags are null if
    either filing does not resolve to exactly one official; ``is_disputed`` is also null for
    unlabelled pairs. Precision and recall against the clerks' labels are saved as a report.
    """
    filings = with_official_id(
        typed_items.select(*STATEMENT_KEY, "filing_id").distinct(),
        resolve_identities(typed_items),
    )
    unique_official = expr(
        "if(min(official_id) = max(official_id), min(official_id), NULL) AS official"
    )
    pairs = reviews.selectExpr(
        "review_id", "string(filing_a)", "string(filing_b)", "same_official"
    )
    with ScratchTables() as scratch:
        filers = scratch.write(filings.groupBy("filing_id").agg(unique_official))
        for side in "ab":
            official_lookup = filers.toDF(f"filing_{side}", f"official_{side}")
            pairs = pairs.join(official_lookup, f"filing_{side}", "left")
        compared = pairs.selectExpr(
            *(
                "review_id",
                "filing_a",
                "filing_b",
                "official_a",
                "official_b",
                "same_official",
            ),
            "official_a = official_b AS resolved_alike",
            "resolved_alike <> same_official AS is_disputed",
        )
        result = materialize(compared, workspace.table(NAME))
    resolved_pairs = result.filter("resolved_alike IS NOT NULL")
    metrics = classification_quality(resolved_pairs, "same_official", "resolved_alike")
    workspace.report(NAME).replace(metrics)
    return result
