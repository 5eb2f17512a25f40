import os
import tempfile

import pytest

from linkrec.session import local_session

TABLES = ["en_page", "en_redirect", "en_pagelink", "en_categorylink", "uk_page", "wikidata_item", "revision",
          "fr_revision", "fr_page", "fr_redirect", "fr_pagelink", "fr_item", "link_edge"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, 4, app="linkrec-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="linkrec-test-checkpoint-")
        s.conf.set("spark.checkpoint.dir", root)
        s.sparkContext.setCheckpointDir(root)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def tmp_out(tmp_path):
    return str(tmp_path)
