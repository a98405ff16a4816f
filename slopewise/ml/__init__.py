"""The library's models as Spark ML stages, plus holdout scores, cross-validation and learning curves for any estimator.

The stages read and write ML vectors, so they can share a pipeline with built-in and custom stages. Parameter names
are camelCase to follow the Spark ML convention.
"""
