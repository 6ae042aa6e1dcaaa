"""Shared fixtures for the Spark session and input directories."""

import os

import pytest

from matinee.session import build_session
from tests import odd_tables
from tests.support import write_tables, write_text

SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # Share the codegen cache across sessions so that thousands of small queries can reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(os.cpu_count(), SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scratch_dir(tmp_path_factory, monkeypatch):
    """Provide an isolated checkpoint directory for this test's scratch tables."""
    folder = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(
        "matinee.runtime.scratch.checkpoint_folder", lambda _: str(folder)
    )
    return folder


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def odd_inbox(tmp_path_factory):
    """Write the edge-case ``file_lines`` data as delivery files and return the inbox path."""
    inbox = tmp_path_factory.mktemp("inbox")
    for (delivery_id, file_name), lines in odd_tables.FILES.items():
        write_text(
            inbox / f"delivery-{delivery_id}" / file_name,
            *[line or "" for line in lines],
        )
    return str(inbox)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in odd_tables.TABLES}
    )
