"""Test table storage and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.compare import assert_rows
from wardlens.errors import ConfigurationError, MissingInputError
from wardlens.runtime import files, workspace
from wardlens.runtime.session import default_settings
from wardlens.sources.stored import BatchLog, KeyedTable, VersionedTable


def test_versioned_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(MissingInputError):
        versioned_table.read()
    versioned_table.replace(spark.range(2))
    for _ in range(3):
        versioned_table.replace(versioned_table.read().withColumn("id", col("id") + 10))
    assert_rows(versioned_table.read(), [(30,), (31,)])
    assert versioned_table.version() == 4
    assert len(list((tmp_path / "t").iterdir())) == 2


def test_failed_write_preserves_previous_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(spark.range(1))
    failing_df = spark.range(9).select(
        when(col("id") == 8, raise_error("lost")).otherwise(5)
    )
    with pytest.raises(PySparkException, match="lost"):
        versioned_table.replace(failing_df.toDF("id"))
    assert_rows(versioned_table.read(), [(0,)])
    assert_rows(versioned_table.replace(spark.range(7, 8)), [(7,)])


def test_apply_batch_is_idempotent(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    single_row_df = spark.range(1)
    for batch_id in (0, 0, 1, 2, 2):
        versioned_table.apply_batch(batch_id, single_row_df.schema, single_row_df.union)
    assert versioned_table.read().count() == 3


def test_keyed_table_upserts_incrementally_and_bounds_directory_count(
    spark, table, tmp_path
):
    schema = "k string, v int"
    keyed_table = KeyedTable(
        spark, str(tmp_path), table(schema).schema, ["k"], compact_every=2
    )
    assert keyed_table.read().isEmpty()
    expected, written_counts = {}, []
    for batch_id, key in enumerate(["a", None, "b", "a", "c", None]):
        keyed_table.upsert(table(schema, ("first try", 0)), batch_id)
        written_counts.append(
            keyed_table.upsert(
                table(schema, (key, batch_id % 3 or None)), batch_id
            ).count()
        )
        expected[key] = batch_id % 3 or None
        assert_rows(keyed_table.read(), expected.items())
    assert written_counts == [1, 1, 3, 1, 4, 1]
    assert len(list(tmp_path.iterdir())) == 4


def test_failed_compaction_leaves_keyed_table_readable(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, ["id"], compact_every=1
    )
    keyed_table.upsert(spark.range(2), 0)
    with pytest.raises(PySparkException, match="lost"):
        keyed_table.upsert(
            spark.range(1).select(raise_error("lost").cast("long").alias("id")), 1
        )
    assert_rows(keyed_table.read(), [(0,), (1,)])


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(KeyError), files.temporary_folder(
        spark, str(tmp_path), "kept"
    ) as temp_dir:
        files.write_text(spark, files.child_path(temp_dir, "note"), "x")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "77", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_batch_log_write_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    schema = spark.range(0).schema
    assert log.read(schema).isEmpty()
    for batch_id in (0, 1, 1):
        log.write(spark.range(1), batch_id)
    assert_rows(log.read(schema), [(0, 0), (0, 1)])
    assert_rows(log.read(schema, before=1), [(0, 0)])


@pytest.mark.parametrize("name", ["..", ".", "", "../x", "/etc", "a/b", "*", "s3://b"])
def test_child_path_prevents_path_traversal(tmp_path, name):
    assert (
        Path(files.child_path(str(tmp_path), name)).resolve().parent
        == tmp_path.resolve()
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(workspace.fresh_dir(spark, "job")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


def test_cluster_without_shared_dir_raises_configuration_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
