"""tablewise: predictive analytics on tables, written as Spark DataFrame jobs.

The package loads and validates raw inputs, profiles them, prepares features,
draws reproducible samples and splits, and trains, scores and evaluates
decision trees, elastic-net regressions, factor-model recommenders and
k-means clusterings.  Every operator takes and returns DataFrames; the work is
planned by Catalyst and runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
