"""Recommendation-log and contextual-bandit analytics on Spark.

The package turns viewer ratings, a movie catalogue, knowledge-graph side
features and the logs of a live bandit service into training examples,
feature vectors, fitted linear and ranking policies, batch recommendations
and offline evaluation metrics.  Every operator is a ``DataFrame ->
DataFrame`` function built from Spark SQL expressions; the few numeric
kernels that Spark has no expression for (small matrix solves, blocked
inner products) run as Arrow-batched pandas functions inside Spark tasks.

Subpackages:

* ``sources``   - declared table schemas, readers and sinks.
* ``functions`` - column expressions shared by many operators.
* ``operators`` - table-level operators grouped by subject.
* ``plans``     - end-to-end jobs that read a data folder and return a table.
* ``streaming`` - Structured Streaming jobs for the feedback loop.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
