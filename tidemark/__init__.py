"""tidemark: a Spark-native market-data lake.

Raw trade prints, vendor price downloads and vendor news payloads are refined
into bronze, silver and gold tables, and two analytics run over gold: the news
signal (was a headline's day trading above its moving average?) and the daily
point of control (which price level traded the most volume?).

Every operator is a ``DataFrame -> DataFrame`` function or a Column builder,
built from Spark's own expressions so that Catalyst can prune, push down and
generate code for the whole plan.
"""

__version__ = "0.1.0"
