"""adkpi: advertising and payment KPI analytics on Spark.

The library loads ad-event and payment logs, builds the daily campaign KPI
mart (one row per date, campaign, channel and country), and answers the
dashboard, anomaly, data-quality and SQL-assistant questions asked of it as
ordinary DataFrame plans.

Subpackages:

* ``sources``   -- reading logs and landing CSV lines, writing tables.
* ``functions`` -- column expressions: ratios, rounding, formatting, SQL screening.
* ``operators`` -- DataFrame -> DataFrame building blocks (mart, rollups, checks).
* ``plans``     -- whole jobs that wire sources, operators and sinks together.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
