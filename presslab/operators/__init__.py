"""Distributed building blocks shared by the jobs: ordering, partitioning, sampling, histograms, splits."""
