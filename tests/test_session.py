"""Shared folders come from the session; a default is used only when the session names none."""

import os

from roaskit.session import CHECKPOINT_CONF, checkpoint_dir, resolve_checkpoint_folder, scratch_path


def test_checkpoint_folder_is_read_from_the_session(spark):
    configured = spark.conf.get(CHECKPOINT_CONF)
    assert checkpoint_dir(spark) == configured
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(os.path.join(configured, "x"))
    assert not spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty()


def test_default_folder_only_when_unset():
    assert resolve_checkpoint_folder("/shared/ck", "/wh") == "/shared/ck"
    assert resolve_checkpoint_folder(None, "/wh") == os.path.join("/wh", "_checkpoints")
    assert resolve_checkpoint_folder("", "/wh") == os.path.join("/wh", "_checkpoints")
