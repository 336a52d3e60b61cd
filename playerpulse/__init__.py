"""Player-retention analytics on Spark.

The package turns a table of per-player activity into churn labels, engineered
features, exploratory profiles, boosted-tree churn models, model evaluations and
scored retention decisions, for batch tables and for request streams.

Layout:

* ``sources``    -- reading and writing the player, request and report tables.
* ``functions``  -- column expressions (features, rules, validation, cleaning).
* ``operators``  -- DataFrame-to-DataFrame operators built from those columns.
* ``plans``      -- end-to-end jobs that read a data folder and return a result.
* ``streaming``  -- Structured Streaming jobs over the request stream.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
