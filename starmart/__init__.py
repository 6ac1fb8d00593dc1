"""starmart: report-ready marts over a retail sales star schema, built on Spark.

The library turns three tables (order lines, a product catalog and a customer
master) into the reporting tables a BI dashboard reads: customer value with RFM
scores and personas, product profitability with ROI and Pareto tiers, monthly
profit trends, and shipping performance by country. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst prunes, pushes down and plans the whole chain.

Subpackages:

* ``functions``  column expressions: exact ratios, calendar arithmetic, labels
* ``sources``    declared schemas, table readers, CSV line parsing
* ``operators``  the marts and the reports, quality checks and dimension work
* ``plans``      jobs that read a folder of tables and run one report each
* ``streaming``  Structured Streaming loads and running aggregates
"""

from starmart.config import DEFAULTS

__all__ = ["DEFAULTS"]
