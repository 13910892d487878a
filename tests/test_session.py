"""The shared folder comes from the session's setting; each run gets a new path."""

import os

from tessera.session import RECOMMENDED_CONF, apply_recommended_conf, ensure_checkpoint_dir, new_output_dir, shared_dir


def test_shared_dir_is_the_configured_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert ensure_checkpoint_dir(spark) == shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir()


def test_new_output_dirs_are_fresh_and_distinct(spark):
    a, b = new_output_dir(spark, "x"), new_output_dir(spark, "x")
    assert a != b and not os.path.exists(a) and not os.path.exists(b)


def test_recommended_settings_apply(spark):
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        apply_recommended_conf(spark)
        assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())
    finally:
        for k, v in before.items():
            if v is not None:
                spark.conf.set(k, v)
