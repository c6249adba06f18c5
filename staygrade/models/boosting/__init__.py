"""Gradient-boosted regression trees with L1 and L2 regularization and early stopping.

MLlib's ``GBTRegressor`` lacks L1/L2 regularization, early stopping patience, per-tree feature
sampling and depths above 30, so trees are built here from histograms aggregated across partitions.
"""

from staygrade.models.boosting.model import BoostedModel
from staygrade.models.boosting.trees import BoostingParams

__all__ = [
    "BoostedModel",
    "BoostingParams",
]
