"""Fixtures for plan tests. Parametrize a test with `plan` and `dataset` to get that run's `result`."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import Row

from playstats.plans.registry import PLANS
from tests.plans import odd_dataset
from tests.support import get_data_dir


class Result(NamedTuple):
    columns: list[str]
    rows: list[Row]


@pytest.fixture(scope="package")
def datasets(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": get_data_dir("sf0.01"),
        "large": get_data_dir("sf0.1"),
        "odd": odd_dataset.write(tmp_path_factory.mktemp("odd")),
        "empty": odd_dataset.write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="package")
def runs(request, spark, datasets):
    """Run the plans needed by the selected tests concurrently, since a single small run leaves most cores idle."""

    def run_plan(plan: str, dataset: str) -> Result:
        session = spark.newSession()
        # Results must not depend on the caller's session time zone.
        session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        result = PLANS[plan](session, datasets[dataset])
        return Result(result.columns, result.collect())

    test_params = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    run_keys = dict.fromkeys(
        (params["plan"], params["dataset"]) for params in test_params
    )
    pool = ThreadPoolExecutor(5)
    yield {key: pool.submit(run_plan, *key) for key in run_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, plan, dataset) -> Result:
    return runs[plan, dataset].result()


@pytest.fixture
def data_dir(datasets, dataset) -> str:
    return datasets[dataset]
