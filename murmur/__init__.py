"""murmur: comment analytics on Spark.

Cleans, screens, labels and summarises large tables of video comments with
plain DataFrame operations. Column functions live in ``murmur.functions``,
DataFrame operators in ``murmur.operators``, readers and writers in
``murmur.sources``, end-to-end jobs and named queries in ``murmur.plans`` and
the streaming screening job in ``murmur.streaming``.
"""

__version__ = "0.1.0"
