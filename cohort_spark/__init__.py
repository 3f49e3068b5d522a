"""Spark-native analytics for genomic variants, clinical operations, trial registries,
drug-safety reports, drug pipelines, clinical-genomic cohorts and text collections.

Every query is a function ``f(spark, data_dir, **params) -> DataFrame`` built from the
DataFrame API so that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["session"]
