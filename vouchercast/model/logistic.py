"""Conversions between probabilities and margins (the ensemble's raw log-odds output)."""

from __future__ import annotations

import numpy as np


def log_odds(probability: float) -> float:
    """Return the logit of ``probability``. The result is infinite for 0 or 1."""
    with np.errstate(divide="ignore"):
        return float(np.log(probability) - np.log1p(-probability))


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function, the inverse of ``log_odds``."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))
