"""Euclidean k-means: single fits, sweeps over k, per-group models and summary reports."""
