import re

import pytest

from tests.llm.corpus import plan
from wardhouse.llm import rows


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test twice: with the default broadcast threshold, and with it disabled to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(rows, "BROADCAST_ROWS", -1)


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that the plans of a result and its materialized intermediates have no Python execution or cross joins."""
    plans, original_materialize = [], rows.materialize
    monkeypatch.setattr(
        rows,
        "materialize",
        lambda df: plans.append(plan(df)) or original_materialize(df),
    )

    def check_plans(result_df):
        assert not re.search(
            "Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop",
            "".join([*plans, plan(result_df)]),
        )

    return check_plans
