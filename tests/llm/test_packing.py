"""Packed sequences: every token once, no gaps, and similar documents side by side."""

import itertools
import os
import zlib

import numpy as np
import pytest

from roaskit.llm import packing


@pytest.mark.parametrize("bits,dimensions", [(3, 2), (2, 4), (5, 2), (3, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_space(bits, dimensions):
    points = np.array(list(itertools.product(range(2 ** bits), repeat=dimensions)))
    keys = packing.hilbert_keys(points, bits)
    assert sorted(keys.tolist()) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
