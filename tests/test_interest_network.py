"""Tests for grouping officials by shared interests. All people and firms are fictional."""

import json
from functools import partial

from civicpress.operators.graphs import connected_components
from civicpress.plans.disclosures import mart, network
from civicpress.storage import ScratchTables, checkpointed
from tests.support import assert_same_rows, create_raw_table


def test_tables_that_scale_with_input_are_not_broadcast(spark, monkeypatch):
    items = [
        dict(
            id=f"{filer} in {firm}",
            filer_name=f"filer {filer}",
            template_name="ScheduleA2",
            content_json=json.dumps({"EntityName": f"Firm {firm}"}),
            is_archived=(filer, firm) == (3, 3),
        )
        for filer in range(4)
        for firm in (filer, filer + 1)
    ]
    items_df = checkpointed(create_raw_table(spark, "disclosure_items", items))
    original_write, plans = ScratchTables.write, []

    def capture_plan_and_write(self, df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(self, df)

    monkeypatch.setattr(ScratchTables, "write", capture_plan_and_write)
    multi_pass_components = partial(connected_components, edges_per_chunk=2)
    monkeypatch.setattr(network, "connected_components", multi_pass_components)
    groups = checkpointed(
        network.find_shared_interest_groups(mart.get_current_holdings(items_df))
    )
    connected_rows = [(f"filer {filer}", "filer 0", 3, 4) for filer in range(3)]
    assert_same_rows(groups, [*connected_rows, ("filer 3", "filer 3", 1, 1)])
    assert len(plans) > 2 and not any("BroadcastExchange" in plan for plan in plans)
