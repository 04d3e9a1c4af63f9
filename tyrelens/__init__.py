"""tyrelens: inventory history and forecast analytics on Spark.

The library turns daily tyre stock history, weekly stock and price forecast
runs, a warehouse catalog and free-text documents into reports, exports,
forecasts and curated tables. Every operator is a plain ``DataFrame ->
DataFrame`` function built from Spark SQL expressions, so Catalyst plans,
prunes and distributes the work; reading and writing stay at the edges
(``tyrelens.sources``), and ready-to-run jobs live in ``tyrelens.plans``.
"""

__version__ = "0.1.0"
