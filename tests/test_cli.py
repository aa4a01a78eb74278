"""The command-line runner resolves jobs by module and function name."""

import pytest

from storelens.__main__ import resolve
from storelens.plans import reports


def test_resolves_plan_functions():
    assert resolve("reports.sales_trends") is reports.sales_trends


@pytest.mark.parametrize("name", ["sales_trends", "reports.no_such_job"])
def test_rejects_unknown_jobs(name):
    with pytest.raises(SystemExit):
        resolve(name)
