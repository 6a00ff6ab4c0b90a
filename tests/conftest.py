import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from vitrina.session import build_session

    s = build_session("local[4]", shuffle_partitions=4, app="vitrina-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf01():
    from tests.oracle import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck01(sf01):
    from tests.oracle import duck

    return duck(sf01)


_DUCKS: dict = {}


@pytest.fixture(scope="session", params=["sf0.01", "odd", "sf0.1"])
def data_root(request):
    """The table folders every reference-SQL comparison runs on: two regular scales and the odd tables."""
    from tests.oracle import data_dir

    return data_dir(request.param)


@pytest.fixture(scope="session")
def duck_of():
    from tests.oracle import duck

    def get(root):
        if root not in _DUCKS:
            _DUCKS[root] = duck(root)
        return _DUCKS[root]

    return get
