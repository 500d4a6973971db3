"""Trainers and scorers.

Trainers either use Spark ML estimators or run their own loop of Spark
aggregations (one pass over the data per optimisation step, with only
model-sized numbers returning to the driver).  Scorers turn a fitted model
into column expressions, so scoring stays inside whole-stage code generation.
"""
