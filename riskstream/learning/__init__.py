"""Logistic regression trained incrementally across batches.

All solvers minimise the same objective: mean log loss plus ``penalty / 2`` times the sum of
squared weights, with an unregularised intercept. Examples stay on the executors; only
model-sized aggregates are collected to the driver.
"""
