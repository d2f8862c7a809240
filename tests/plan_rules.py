"""Checks that the library's physical plans contain no operators that scale poorly."""

import re

FORBIDDEN_OPERATORS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "rows passing through Python": r"EvalPython|InPandas|InArrow",
    "a sort or window in one task": r"(Sort|Window) \[.*\n.*Exchange SinglePartition",
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df):
    """Assert that the physical plan has no forbidden operators, then return ``df``."""
    plan = plan_text(df)
    for description, pattern in FORBIDDEN_OPERATORS.items():
        assert not re.search(pattern, plan), f"{description} in\n{plan}"
    return df
