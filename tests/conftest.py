import json
import os
from pathlib import Path

import pytest

from cabcarbon.session import build_session
from cabcarbon.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    conf = {
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def finished_tasks(spark, tmp_path_factory):
    """Yield a function that reads the metrics of completed tasks from a per-test event log."""
    log_dir = tmp_path_factory.mktemp("events")
    sc = spark._jsc.sc()
    jvm = spark._jvm
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )

    def read_task_metrics():
        sc.listenerBus().waitUntilEmpty()
        (log_file,) = log_dir.glob("tasks*")
        events = map(json.loads, log_file.read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    listener.start()
    sc.addSparkListener(listener)
    yield read_task_metrics
    sc.removeSparkListener(listener)
    listener.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Sample dataset of about 42,000 trips spanning ten years."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Dataset of a few thousand edge-case trips: thresholds, ties, nulls and day boundaries."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def unpriced_data(tmp_path_factory):
    """Dataset whose lookup table has no yellow fleet factor and a green fleet factor of 0."""
    trips = made_up.generate_edge_case_trips(300)
    factors = [made_up.make_factor("green_taxi", 0)]
    return made_up.write_tables(
        tmp_path_factory.mktemp("unpriced"), trips, factors=factors
    )


@pytest.fixture(scope="session")
def barren_data(tmp_path_factory):
    """Dataset where cleaning leaves no green trips and one yellow trip with all-null data."""
    null_trip = {key: made_up.trip()[key] for key in ("fleet", "source_file")}
    trips = [null_trip, null_trip, made_up.trip(fleet="green", passenger_count=0)]
    return made_up.write_tables(
        tmp_path_factory.mktemp("barren"), trips, [null_trip], made_up.FACTORS
    )


@pytest.fixture(scope="session")
def all_data(sample_data, awkward_data, unpriced_data, barren_data, empty_data):
    return [sample_data, awkward_data, unpriced_data, barren_data, empty_data]
