"""Tests for the configuration the library needs from an externally created SparkSession."""

from __future__ import annotations

from unittest import mock

import pytest

from stormstock.session import PREFERRED_SETTINGS, configure, new_output_path


def test_configure_applies_required_settings_and_preserves_user_tuning(spark):
    session = spark.newSession()
    user_conf = {"spark.sql.files.openCostInBytes": "8m"}
    for key, value in {"spark.sql.session.timeZone": "Asia/Tokyo", **user_conf}.items():
        session.conf.set(key, value)
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert {
        key: session.conf.get(key) for key in PREFERRED_SETTINGS
    } == PREFERRED_SETTINGS | user_conf


def test_output_path_requires_shared_directory_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_output_path(cluster_session, "job")
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert new_output_path(cluster_session, "job").startswith(
        "hdfs:///shared/stormstock/job-"
    )
