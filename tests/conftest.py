import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from reelstat.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, app="reelstat-tests")
    yield session
    session.stop()
