"""Test atomic commits and compaction of incremental tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playrank.sources import store as store_module
from playrank.sources.store import IncrementalTable, Store, sum_by
from tests.helpers import to_sorted_tuples


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path).publish(
        {"a": spark.range(1), "b.csv": spark.range(2)}, run="first"
    )
    failing_df = spark.range(5).filter(F.assert_true(F.col("id") < 3).isNull())
    with pytest.raises(PySparkException):
        store.publish({"a": spark.range(5), "b.csv": failing_df}, run="second")
    for reader in (store, Store(spark, tmp_path)):
        assert (reader.version, reader.notes) == (1, {"run": "first"})
        assert (
            to_sorted_tuples(reader.read("a")),
            to_sorted_tuples(reader.read("b.csv")),
        ) == ([(0,)], [(0,), (1,)])


def test_overwriting_keeps_other_tables_and_old_versions_readable(spark, tmp_path):
    Store(spark, tmp_path).publish({"a": spark.range(1), "b": spark.range(2)})
    Store(spark, tmp_path).publish({"a": spark.range(3)})
    assert [Store(spark, tmp_path).read(name).count() for name in "ab"] == [3, 2]
    assert Store(spark, tmp_path, version=1).read("a").count() == 1


def test_conflicting_commit_is_rejected(spark, tmp_path):
    stale_store = Store(spark, tmp_path)
    Store(spark, tmp_path).publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_store.publish({"a": spark.range(2)})
    assert Store(spark, tmp_path).row_count("a") == 1


def test_compaction_merges_small_parts_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    table = IncrementalTable("totals", "id long, n long", "id", sum_by(["id"]))
    store = Store(spark, tmp_path)
    for batch_size in [1000] + [2] * 7:
        with store.commit():
            store.add(
                table, spark.range(batch_size).withColumn("n", F.lit(1).cast("long"))
            )
        assert len(store.paths("totals")) <= 3
    assert (
        store.paths("totals")[0] == Store(spark, tmp_path, version=1).paths("totals")[0]
    )
    assert to_sorted_tuples(Store(spark, tmp_path).read(table)) == [
        (key, 8 if key < 2 else 1) for key in range(1000)
    ]
