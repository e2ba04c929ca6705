"""Fixtures for the corpus operators."""

import pytest

from muster.llm.count_min import BLOCK_BYTES_CONF


@pytest.fixture
def tiny_blocks(settings):
    """Lower the block size so even a small corpus is split into many blocks, shards and tiles."""
    with settings({BLOCK_BYTES_CONF: "16384"}):
        yield
