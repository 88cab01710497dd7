import os
from pathlib import Path

import pytest

from tapelens.session import get_session
from tapelens.sources.lake import Lake
from tapelens.sources.table import Table
from tests import odd_data
from tests.rows import write_data

FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in an unusual time zone to catch results that depend on the time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Tests are short, so the JVM's slower optimising compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            # On a local disk the defaults spawn a process for nearly every checkpoint file.
            "spark.sql.streaming.checkpointFileManagerClass": FILESYSTEM_CHECKPOINT_MANAGER,
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    return write_data(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a job crash by failing a table's next commit after its files are written."""

    def inject_failure(path_suffix: str) -> None:
        original_commit = Table._commit

        def failing_commit(table, *args):
            if not table.path.endswith(path_suffix):
                return original_commit(table, *args)
            monkeypatch.setattr(Table, "_commit", original_commit)
            raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(Table, "_commit", failing_commit)

    return inject_failure
