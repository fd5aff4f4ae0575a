"""Sales, purchasing and inventory analytics for a bookstore chain, on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``inkwell.sources``    declared schemas, table loading, versioned snapshots
* ``inkwell.functions``  column expressions (periods, birthdays, money, labels)
* ``inkwell.operators``  reports, table mutations, change-feed maintenance,
                         data-quality checks, estimates and models
* ``inkwell.plans``      named jobs with their default parameters, SQL functions,
                         the nightly batch
* ``inkwell.streaming``  Structured Streaming twins of the maintenance jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
