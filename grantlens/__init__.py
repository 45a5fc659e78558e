"""grantlens: patent grant analytics on Spark.

Cleans raw tab-separated patent extracts into patents, inventors, companies,
their bridge and technology categories, and answers ranking, trend, geography
and category questions over them with DataFrame plans.
"""

__version__ = "0.1.0"
