from types import SimpleNamespace

import pytest

from tapelens.session import (
    CHECKPOINT_DIR_KEY,
    default_settings,
    get_shared_dir,
    run_concurrently,
    materialize_bucketed,
)

DISCOVERY_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def make_stub_session(master: str, settings: dict):
    """Build a minimal SparkSession stub for get_shared_dir. The URLs used with it are fake."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///work"}))
        == "hdfs:///work"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_stub_session(master, {}))


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]", {})
    assert (
        get_shared_dir(session)
        == get_shared_dir(session)
        == str(next(tmp_path.iterdir()))
    )


def test_default_settings_respect_session_config_and_allow_concurrent_use(spark):
    defaults = {DISCOVERY_THRESHOLD_KEY: 7, "spark.sql.shuffle.partitions": 999}

    def read_threshold() -> str:
        with default_settings(spark, defaults):
            return spark.conf.get(DISCOVERY_THRESHOLD_KEY)

    with default_settings(spark, defaults):
        assert run_concurrently(spark, read_threshold, read_threshold) == ["7", "7"]
        assert spark.conf.get(DISCOVERY_THRESHOLD_KEY) == "7"
        assert spark.conf.get("spark.sql.shuffle.partitions") != "999"
    assert spark.conf.get(DISCOVERY_THRESHOLD_KEY, None) is None


def test_bucketed_table_is_not_shuffled_in_join_and_leaves_no_catalog_entry(
    spark, capsys
):
    bucketed_df = materialize_bucketed(
        spark.range(40).selectExpr("id DIV 10 AS tens", "id"), "tens", "numbers"
    )
    joined_df = bucketed_df.join(spark.range(2).toDF("tens").hint("merge"), "tens")
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(row.id for row in joined_df.collect()) == list(range(20))
    assert not spark.catalog.listTables(pattern="tapelens_*")
