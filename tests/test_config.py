import os

from faretrail.config import TableSettings, settings_for, warehouse_dir


def test_warehouse_uri_is_kept_as_given(spark):
    value = warehouse_dir(spark)
    conf = spark.conf.get("spark.sql.warehouse.dir")
    assert value == conf or value == os.path.abspath(conf)
    assert not value.startswith(os.getcwd() + "/file:")
    assert settings_for(spark, "/data/feed").path("silver").startswith(value.rstrip("/") + "/")


def test_namespaces_differ_per_source_folder(spark):
    a = settings_for(spark, "/data/one")
    b = settings_for(spark, "/data/two")
    assert a.namespace != b.namespace
    assert a.namespace == settings_for(spark, "/data/one").namespace


def test_table_and_checkpoint_paths():
    s = TableSettings(root="/shared/warehouse/", namespace="taxi")
    assert s.path("silver") == "/shared/warehouse/taxi/trips_silver"
    assert s.checkpoint("dedup") == "/shared/warehouse/_checkpoints/taxi/dedup"
