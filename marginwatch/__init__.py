"""marginwatch: order and customer profitability analytics on Apache Spark.

The library audits and cleans a wide order-item export, rolls items up to
orders, classifies customers by lifetime profit and shows how each customer
performs before and starting at their 1st, 2nd and 3rd loss-making order.
Around that core it applies a correction feed, analyses a product-site
request log, keeps results current from streams and trains a few MLlib
models. Every job is a composition of DataFrame operations that Catalyst
plans; hot keys are split explicitly so that no single task holds a whole
customer, item or address.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
