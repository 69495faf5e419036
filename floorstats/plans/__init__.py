"""Predefined queries over a directory of input tables.

Each query is a function ``(spark, data_dir, ...) -> DataFrame`` in its area's ``queries`` module.
Queries that run a job use fresh state in the shared checkpoint directory and return the persisted
output. Reference SQL files alongside each module specify the expected results.
"""
