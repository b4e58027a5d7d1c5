"""The analysis jobs, one module per domain. Every public query has the signature
``query(spark, source, **params) -> DataFrame``."""
