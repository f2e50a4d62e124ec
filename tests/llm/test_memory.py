"""Memory that the text operators need in a task, whatever the size of an Arrow batch."""

import tracemalloc

import numpy as np
import pyarrow as pa

from posada.llm import quality
from posada.llm.text import blocks
from tests.llm.rows import prose


def test_large_batches_are_measured_in_little_memory():
    column = pa.array([prose(2_000, seed) for seed in range(20)] * 30)
    assert column.nbytes > 6_000_000
    tracemalloc.start()
    try:
        words = sum(quality.measure(texts, np.zeros(quality.BUCKETS))["n_words"].sum() for _, _, texts in blocks(column))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 600 * 2_000 and peak < 80_000_000
