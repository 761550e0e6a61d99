"""candlefold: a Spark-native research engine for daily stock prices.

The package turns vendor quote files into a clean (stock_id, date) panel,
derives calendars, returns and volatility, expands trailing price windows
into chart images and numeric series, fits and scores prediction models,
and evaluates signals with bucket portfolios, classification metrics and
pooled regressions. Every operator takes and returns Spark DataFrames.

Layout:
    sources    typed scans of the raw tables, stores and round trips
    functions  column-expression helpers (parsing, ranks, rounding, stats)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs that take (spark, data_dir) and return a DataFrame
    streaming  incremental ingestion of quote files as they arrive
"""

__version__ = "0.1.0"
