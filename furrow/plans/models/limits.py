"""Thresholds that limit the influence of outliers and small groups on the models."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TrainingLimits:
    """Clipping thresholds and minimum sample sizes. None of them drops input rows.

    Data entry errors put some prices off by a factor of ten, and small groups give unreliable estimates.

    Training prices are clipped to within ``price_surprise`` of the expected price, and the forecaster's prices to
    within ``price_move`` of the series' recent median, both on a log scale. Features are clipped to
    ``standard_score`` standard deviations from the mean. The recommender needs at least ``rows_per_cell`` rows to
    rely on a cell, and feature ranking needs ``rows_per_commodity`` rows both before and after the cutoff.
    """

    price_surprise: float = 0.7
    price_move: float = 0.5
    standard_score: float = 5.0
    rows_per_cell: int = 60
    rows_per_commodity: int = 30
