"""lojastar: a retail sales lakehouse on Apache Spark.

Landing feeds (customers, products, stores, sales) are ingested into bronze,
cleaned, deduplicated and validated into silver with quarantines, modelled as
a star schema with marts in gold, and measured by data-quality checks. Every
step is a DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
