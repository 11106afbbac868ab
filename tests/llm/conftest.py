import os

import pytest


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Return the path to sample tables small enough for brute-force comparisons."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
