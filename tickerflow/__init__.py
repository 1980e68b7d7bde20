"""tickerflow: market price series and crypto news as Spark DataFrame jobs.

The package is organised the way a Spark job is:

* ``sources``   readers and writers (Parquet, CSV/TSV, JSON, JDBC, HTTP fetch)
* ``functions`` column-level building blocks (percent change, hour timestamps,
                text clean-up, link rules, HTML parsing, exact quantiles)
* ``operators`` DataFrame -> DataFrame steps (prices, market metrics, trends,
                maintenance, feed payloads, news)
* ``plans``     end-to-end jobs wired from operators, reading tables by name
* ``streaming`` incremental ingest with Structured Streaming
"""

__version__ = "0.1.0"
