"""Query plans, one module per domain. Each public query is ``f(spark, data_dir, **params)``."""
