import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plyworks.session import session_builder
from plyworks.sources.tables import SCHEMAS
from tests import odd_rows
from tests.brute_force import BruteForce


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder under TEST_DATA_DIR as it is, or on 'empty' tables,"
        " instead of on sf0.01 with odd rows mixed in",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return session_builder().master("local[*]").config(map=spark_conf).getOrCreate()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    data_root = Path(os.environ["TEST_DATA_DIR"])
    tables_option = request.config.getoption("--tables", None)
    if tables_option and tables_option != "empty":
        return str(data_root / tables_option)
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        source = data_root / "sf0.01" / f"{name}.parquet"
        target = output_dir / f"{name}.parquet"
        if name not in odd_rows.EDGE_CASE_ROWS:
            target.write_bytes(source.read_bytes())
            continue
        table = pq.read_table(source)
        edge_cases = pa.Table.from_pylist(
            [
                dict(zip(table.column_names, row))
                for row in odd_rows.EDGE_CASE_ROWS[name]
            ],
            table.schema,
        )
        pq.write_table(
            table[:0] if tables_option else pa.concat_tables([table, edge_cases]),
            target,
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs DuckDB SQL against the test tables and returns an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="session")
def expected(data_dir, sql):
    return BruteForce(data_dir, sql)
