"""aerolake: weather and air-quality observations as Spark DataFrame jobs.

Raw answers of a weather service and an air-pollution service are landed,
flattened, typed, joined per polling run and site, and appended to a history
table without duplicates.  Analytics, data-quality reports, streaming
variants and models run over the same typed tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
