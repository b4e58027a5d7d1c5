"""Reusable distributed operators: running totals and ranks, percentiles, sequence
lag within a key, histograms, box statistics, correlation and rank tests."""
