"""One function per query: ``(spark, folder) -> DataFrame`` over the input tables."""
