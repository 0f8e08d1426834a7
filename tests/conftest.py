import os
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from aulario.operators import joins
from aulario.queries import QUERIES
from aulario.session import build_session
from aulario.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_rows
from tests.model.crawl import Crawl
from tests.support import get_executed_plan, read_rows, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="empty,awkward,sf0.01",
        help="table sets to check results on: empty, awkward[:seed] or folders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run many short queries, so the optimising JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, even one with a half-hour offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("aulario-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _write_edge_case_tables(tmp_path_factory, seed):
    tables = {table: generate_edge_case_rows(table, seed) for table in SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return _write_edge_case_tables(tmp_path_factory, 0)


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    name, _, seed = request.param.partition(":")
    if name == "empty":
        return write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
        )
    if name == "awkward":
        return _write_edge_case_tables(tmp_path_factory, int(seed or 0))
    return _sample_data_path(name)


@pytest.fixture(scope="session")
def crawl(data_dir):
    return Crawl(partial(read_rows, data_dir))


@pytest.fixture(scope="session")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since planning dominates runtime on small tables."""
    thread_state = threading.local()
    original_init = DataFrameWriter.__init__
    original_hot_keys = joins.hot_keys

    def spy_writer_init(writer, df):
        if hasattr(thread_state, "plans"):
            thread_state.plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    def spy_hot_keys(df, key):
        if hasattr(thread_state, "sampled"):
            thread_state.sampled.append(get_executed_plan(df.select(key)))
        return original_hot_keys(df, key)

    def run_query(name):
        thread_state.plans, thread_state.sampled = [], []
        result_df = QUERIES[name](spark.newSession(), data_dir)
        plan = "".join([*thread_state.plans, get_executed_plan(result_df)])
        output = {"columns": result_df.dtypes, "table": result_df.toArrow()}
        return SimpleNamespace(plan=plan, sampled=thread_state.sampled, **output)

    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    query_names = dict.fromkeys(
        case["query_name"] for case in cases if "query_name" in case
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
        patch.setattr(DataFrameWriter, "__init__", spy_writer_init)
        patch.setattr(joins, "hot_keys", spy_hot_keys)
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture
def result(results, query_name):
    """Return one query's ``columns``, Arrow ``table`` and physical ``plan``, including its writes.

    ``sampled`` lists the plans of the DataFrames that its joins sampled for hot keys.
    """
    return results[query_name].result()
