"""Batch jobs that update the stored tables.

Each table update is atomic and each step is idempotent, so an interrupted job can be completed by
rerunning it with the same arguments.
"""
