import os
import shutil
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest

from meterhouse import Dataset, build_session
from meterhouse.sources.scratch import stored
from meterhouse.sources.tables import PartitionedTable
from tests.awkward import write_edge_case_tables
from tests.builders import ride, write_tables
from tests.comparison import values


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def data_dir(request):
    """Return the input directory selected by an indirect parameter, such as 'awkward'."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def dataset(spark, tmp_path_factory):
    """Return a factory that builds a Dataset from ``write_tables`` keyword arguments."""
    return lambda **tables: Dataset(
        spark, write_tables(tmp_path_factory.mktemp("data"), **tables)
    )


@pytest.fixture
def result_of(spark, dataset):
    """Return a helper that runs a query on tables passed by keyword and collects sorted rows."""

    def run_query(query, *args, **tables):
        result_df = query(spark, dataset(**tables).folder, *args)
        return values(result_df, *result_df.columns)

    return run_query


@pytest.fixture
def crash_in_swap(monkeypatch):
    """Return a context manager that fails a write after deleting the oldest month partition."""
    original_write = PartitionedTable._write

    @contextmanager
    def simulate_crash(table_path):
        def write_or_crash(table, df, output_dir, *args, **kwargs):
            if output_dir != table_path:
                return original_write(table, df, output_dir, *args, **kwargs)
            shutil.rmtree(min(Path(table_path).glob("*=*")))
            raise OSError("the application died")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="application died"
        ):
            patch.setattr(PartitionedTable, "_write", write_or_crash)
            yield

    return simulate_crash


@pytest.fixture
def assert_lean_fact_writes(spark, dataset, monkeypatch, capsys):
    """Return a helper that runs a job as if at scale and checks its fact write plans and files."""
    original_write = PartitionedTable._write
    plans = []
    files = []

    def capture_plan(df):
        if "trip_id" in df.columns:
            df.explain()
            plans.append(capsys.readouterr().out)
        return df

    def explain_and_store(df, output_dir):
        return stored(capture_plan(df), output_dir)

    def explain_and_write(table, df, output_dir, *args, **kwargs):
        original_write(table, capture_plan(df), output_dir, *args, **kwargs)
        if "trip_id" in df.columns:
            files.extend(Path(output_dir).rglob("*.parquet"))

    def check_fact_writes(job):
        data = dataset(
            yellow=[ride("2025-05-05"), ride("2025-07-05"), ride("2025-07-05")],
            green=[ride("2025-07-05")],
            yellow_reissues=[ride("2025-05-06")],
            requests=[(datetime(2025, 7, 1), None)],
        )
        session = spark.newSession()
        session.conf.set("spark.sql.parquet.compression.codec", "snappy")
        monkeypatch.setattr("meterhouse.sources.tables.MAX_FILES_PER_MONTH", 1)
        monkeypatch.setattr("meterhouse.sources.scratch.stored", explain_and_store)
        monkeypatch.setattr(PartitionedTable, "_write", explain_and_write)
        job(session, data.folder)
        ranking_plans = [plan for plan in plans if "WindowGroupLimit" in plan]
        assert ranking_plans and not any("REBALANCE" in plan for plan in plans)
        assert all(
            plan.count("LeftAnti") >= plan.count(", Final") for plan in ranking_plans
        )
        assert files and all(file.name.endswith(".zstd.parquet") for file in files)

    return check_fact_writes
