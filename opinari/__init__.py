"""opinari: product-feedback and marketplace analytics on Apache Spark.

Cleans raw review feeds, tags complaint themes and sentiment, aggregates pain
points, trends and product risk, answers batches of business questions by exact
TF-IDF retrieval, and scores marketplace snapshots -- all as DataFrame jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
