import re

import pytest
from pyspark.sql import DataFrame

from civicpress.storage import ScratchTables


@pytest.fixture
def without_python(monkeypatch):
    """Fail if any scratch table's plan has a Python UDF, Cartesian product or nested loop join."""
    original_write = ScratchTables.write

    def write_with_plan_check(
        self: ScratchTables, df: DataFrame, **options
    ) -> DataFrame:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
        return original_write(self, df, **options)

    monkeypatch.setattr(ScratchTables, "write", write_with_plan_check)
