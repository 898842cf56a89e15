"""Sentiment of short social posts against the weather, as Spark jobs."""
