"""Distributed training and scoring of boosted-tree quantile regression models."""
