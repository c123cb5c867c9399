"""Boosted-tree redemption models, trained from histograms that Spark aggregates across shards of the training data."""
