import os
import subprocess
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

POSTS_SCHEMA = (
    "post_id long, post_type_id int, parent_id long, creation_date string, title string, tags string, body string"
)
VOTES_SCHEMA = "vote_id long, post_id long, vote_type_id int, creation_date timestamp"
COMMENTS_SCHEMA = "comment_id long, post_id long, creation_date timestamp, text string"
LINES_SCHEMA = "src_file string, line_no long, line string"


def scratch_dir() -> str:
    return subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()


@pytest.fixture(scope="session")
def spark():
    from forumlens.session import build_session

    session = build_session("local[*]", shuffle_partitions=8, checkpoint_dir=scratch_dir())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def scratch():
    return scratch_dir()


def rows(df):
    return [tuple(r) for r in df.collect()]


def _order_key(row):
    return tuple((v is None, v if isinstance(v, (int, float)) else 0, "" if isinstance(v, (int, float)) else repr(v)) for v in row)


def bag(df):
    """Rows as a sorted list, for comparing results whose order is free."""
    return sorted(rows(df), key=_order_key)
