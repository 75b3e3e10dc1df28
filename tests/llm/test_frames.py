import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm import frames


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


def test_fragmented_free_memory_is_released_to_os():
    with frames.release_memory_on_exit():
        blocks = [np.ones(2**16, np.uint8) for _ in range(2_000)]
        del blocks[::2]
        rss_before = resident_bytes()
    assert resident_bytes() < rss_before - 2**25


def test_arrow_memory_pool_is_restored_after_exception():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(KeyError), frames.release_memory_on_exit():
        raise KeyError
    assert pa.default_memory_pool().backend_name == original_backend
