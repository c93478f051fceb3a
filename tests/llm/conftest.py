import os

import pyarrow.parquet as pq
import pytest

from fallwatch.llm.blocks import FAN_OUT_CONF_KEY


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table into a pandas DataFrame."""
    return lambda name: pq.read_table(
        os.path.join(sample_dir, f"{name}.parquet")
    ).to_pandas()


@pytest.fixture(params=["direct", "relayed"])
def routing(request, configure):
    """Run a test with both the direct shuffle (small corpora) and the multi-hop shuffle (very large corpora)."""
    if request.param == "relayed":
        configure({FAN_OUT_CONF_KEY: "3"})
