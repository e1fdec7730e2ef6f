"""ledgerline: consumer-transaction analytics on Apache Spark.

Landing, cleaning and deduplication of daily transaction loads, a customer
dimension and risk, churn and lifetime-value marts, declared data checks,
distributed hypothesis tests, and many-series forecasting with backtests.
Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
