"""Warehouse labour productivity and bonuses on Apache Spark.

The package is layered, and each layer depends only on those listed before it:

* ``functions``: column expressions for the business rules.
* ``sources``: schemas, readers and the stored tables.
* ``operators``: DataFrame transformations.
* ``jobs``: restartable batch jobs that update the stored tables.
* ``streaming``: Structured Streaming queries that keep stored tables up to date.
* ``plans``: predefined queries over a directory of input tables.
"""

from floorstats.rules import RULES, Rules

__all__ = ["RULES", "Rules"]
__version__ = "0.1.0"
