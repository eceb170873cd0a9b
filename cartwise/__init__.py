"""cartwise: repeat-purchase analytics for grocery order histories on Apache Spark.

From a history of customer orders the library builds user, product and
user-product features, labels the previously bought products of each target
order, trains and cross-validates a gradient-boosted reorder classifier,
chooses the probability threshold that maximises F1 and writes one predicted
basket per order.  Around that core it offers data-quality reports, CSV
ingestion with quarantine, streaming counters and approximate statistics.

Every step is a function over DataFrames; jobs that read a folder of tables
take ``(spark, data_dir)`` and live in :mod:`cartwise.plans`.
"""

__version__ = "0.1.0"
