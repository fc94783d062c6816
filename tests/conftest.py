from __future__ import annotations

import os
import tempfile

import pytest

from trialscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trialscope-test-")
    session = build_session("local[*]", 8, "trialscope-tests",
                            spark__checkpoint__dir=os.path.join(scratch, "state"),
                            spark__driver__memory="8g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    from tests.oracle import data_root as root
    return root()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path
