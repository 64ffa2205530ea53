"""tickerlake: market-quote analytics on Spark.

Quotes arrive as JSON from a polling client, travel through a message topic
and an object-store landing area, and are refined into typed tables:

    responses -> messages -> landing -> raw (JSON text) -> bronze (typed)
    -> silver (cleaned) -> gold (dashboard tables) + data-quality checks

Every step is a DataFrame -> DataFrame function, so the same expressions run
in batch jobs and in Structured Streaming queries. Runnable jobs, one per
table or report, are the ``(spark, data_dir)`` functions of
``tickerlake.plans.jobs``; ``python -m tickerlake --list`` names them.
"""

__version__ = "0.1.0"

from tickerlake.session import use_utc

__all__ = ["use_utc", "__version__"]
