"""Functions that the variational bound is made of."""

from __future__ import annotations

import numpy as np

from topicmill.operators import evaluate as E


def test_digamma():
    euler = 0.5772156649015329
    assert np.allclose(E.digamma(np.array([1.0, 2.0, 0.5, 100.0])),
                       [-euler, 1 - euler, -euler - 2 * np.log(2), 4.600161852738087], rtol=1e-12)
    assert E.digamma(np.array([0.0]))[0] == -np.inf
