"""shoplens: sales analytics for an online marketplace on Apache Spark.

The library joins the raw order, customer, item, payment, review, product,
seller and category feeds into one wide sales table and computes business
measures, trends, funnels, retention, rankings, forecasts, review-text
statistics and churn models over it as Spark DataFrame and ML jobs.
"""

__version__ = "0.1.0"
