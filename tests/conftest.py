import os
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ridelake import Lake
from ridelake.session import build_session
from tests import awkward_data, builders


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A time zone with daylight saving time exposes any step that shifts wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return builders.create_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables()
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return builders.create_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def zones(spark):
    return builders.create_df(spark, "zones", builders.ZONES)


@pytest.fixture
def lake(spark, zones, tmp_path) -> Lake:
    """Create an empty lake with a zone list. The space in its path catches escaping bugs."""
    empty_lake = Lake(spark, str(tmp_path / "the lake"))
    empty_lake.store_zones(zones)
    return empty_lake


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture
def stages_of(spark):
    """Provide a function that runs a job and returns its stage data from Spark's status store."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages_newest_first = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages_newest_first)

    def capture_stages(job) -> list:
        last_stage_id = next((stage.stageId() for stage in list_stages()), -1)
        job()
        return list(
            takewhile(lambda stage: stage.stageId() > last_stage_id, list_stages())
        )

    return capture_stages


@pytest.fixture
def work_of(stages_of):
    """Provide a function that runs a job and returns its input and shuffle write record counts."""

    def measure(job) -> tuple[int, int]:
        stages = stages_of(job)
        return sum(stage.inputRecords() for stage in stages), sum(
            stage.shuffleWriteRecords() for stage in stages
        )

    return measure
