import pytest

from tests.plan_rules import FORBIDDEN_OPERATORS


@pytest.fixture
def python_tasks(monkeypatch):
    """Allow Arrow UDFs in plans. Operators tested without this fixture must stay in the JVM."""
    monkeypatch.setitem(
        FORBIDDEN_OPERATORS, "rows passing through Python", "BatchEvalPython"
    )
