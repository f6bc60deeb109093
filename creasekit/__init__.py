"""creasekit: a Spark-native ELT engine for ball-by-ball match documents.

Nested JSON match documents land as files in a managed stage or an object
store prefix.  creasekit frames them into documents with file lineage, loads
them once into a raw table, flattens them into three clean tables, keeps a
surrogate-keyed star schema (six dimensions, two facts) current in batch or
incrementally, checks keys and widths, and answers analytical queries.

Every transform is a DataFrame -> DataFrame function, shared by the batch
bootstrap and the incremental refresh.
"""

__version__ = "0.1.0"
