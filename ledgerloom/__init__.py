"""ledgerloom: set-based back-office data jobs on Apache Spark.

The package rebuilds four record-at-a-time jobs as DataFrame plans:

* the delivery backfill, which reads a delivery date out of a JSON name/value
  payload and fills a notice's empty timestamp (``plans.backfill``);
* a loyalty promotion that qualifies merchants, grants pending points and
  later activates or revokes them (``plans.promotion``, ``plans.grant``,
  ``plans.settle``, ``plans.daily``);
* an archive that moves items of retired promotion codes to a history table
  (``plans.archive``);
* a loader for folders of uploaded ``.xlsx`` workbooks (``sources.workbooks``).

Every function takes DataFrames (or a folder of Parquet tables) and returns a
DataFrame; actions happen only in the sinks and checkpoints.
"""

__version__ = "0.1.0"
