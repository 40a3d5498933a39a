"""revlens: review analytics on Spark.

Raw review exports and message-topic envelopes are validated, decoded and
refined into Bronze, Silver and Gold tables; the tables are profiled, turned
into TF-IDF and text-style features, and used to train, evaluate and rank five
sentiment classifiers. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL, Structured Streaming or MLlib, so row-level data stays on
the executors and only one-row summaries or model parameters reach the driver.
"""

__version__ = "0.1.0"
