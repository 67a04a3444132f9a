"""trafficlens: web-traffic analytics on Spark.

Request logs and tracker event lines become an enriched fact table of page and
feed views; reports over that table compute subscriber-weighted unique
visitors, daily timelines and top-ten breakdowns. Every step is a DataFrame
transformation, so the same code runs in batch and in Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
