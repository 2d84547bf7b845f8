"""ledgerlake: a PySpark warehouse for an investment-advisory firm.

Raw spreadsheet feeds (bronze) are cleansed into typed facts and dimensions
(silver) and rolled up into monthly marts (gold): net flows, assets and wallet
share, returns against a benchmark, NPS, activations and goal scorecards,
together with the data-quality checks that guard them.

Every transformation is a DataFrame function planned by Catalyst; table-level
jobs take ``(spark, path)`` where ``path`` is the folder holding the bronze
tables as ``<name>.parquet``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
