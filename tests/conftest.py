import os
from functools import cache, partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.odd_tables import (
    to_arrow_table,
    line,
    make_edge_case_exports,
    make_edge_case_feeds,
    make_edge_case_ledger,
    write_tables,
)
from tillcast.operators.series import daily_series
from tillcast.session import get_session
from tillcast.sources.inputs import SCHEMAS
from tillcast.storage.files import Folder
from tillcast.tuning import run_concurrently


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # The inputs are tiny, so the JVM's optimising compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables at scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    return write_tables(
        input_dir,
        order_ledger=make_edge_case_ledger(),
        **make_edge_case_feeds(),
        **make_edge_case_exports(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize end-to-end query tests over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def results_by_folder(spark, sample_dir, odd_dir, empty_dir):
    """Run a query on all three input directories concurrently; on tables this small, that is barely slower than one."""

    def run_query(query, input_dir):
        return query(spark, input_dir).toArrow()

    input_dirs = sample_dir, odd_dir, empty_dir
    return cache(
        lambda query: run_concurrently(
            spark,
            {
                input_dir: partial(run_query, query, input_dir)
                for input_dir in input_dirs
            },
        )
    )


@pytest.fixture
def result_of(results_by_folder, data_dir):
    """Look up a query's result for the current ``data_dir``."""
    return lambda query: results_by_folder(query)[data_dir]


@pytest.fixture(scope="session")
def apply(spark):
    """Evaluate a column function on a list of texts."""

    def evaluate(column_fn, texts):
        table = pa.table({"text": pa.array(texts, pa.string())})
        return [
            row[0]
            for row in spark.createDataFrame(table)
            .select(column_fn(col("text")))
            .collect()
        ]

    return evaluate


@pytest.fixture(scope="session")
def orders(spark):
    """Build a DataFrame of unified order lines from ledger rows."""

    def make_orders(rows):
        ledger_df = spark.createDataFrame(
            to_arrow_table("order_ledger", rows), SCHEMAS["order_ledger"]
        )
        return ledger_df.withColumn("revenue", expr("price * quantity"))

    return make_orders


@pytest.fixture(scope="session")
def series_of(orders):
    """Build a shop's gap-filled series from daily revenues, where None marks a day without orders."""

    def make_series(revenues, **options):
        rows = [
            line(day, revenue)
            for day, revenue in enumerate(revenues)
            if revenue is not None
        ]
        return daily_series(orders(rows), **options)

    return make_series


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next write to a table fail after its data files are written but before they are committed."""

    def inject_failure(table_name):
        original_create_text = Folder.create_text

        def fail_once(folder, name, text):
            if not folder.path.removesuffix("/_layers").endswith(table_name):
                return original_create_text(folder, name, text)
            monkeypatch.setattr(Folder, "create_text", original_create_text)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "create_text", fail_once)

    return inject_failure
