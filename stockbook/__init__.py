"""stockbook: a Spark ledger for a photocopier dealer.

The library keeps the consumables (stock, receipts, sales) and the machines
(register, rent, return, sell, service, page counters) of the business as
Parquet tables and computes its reports, audits, exports and command replays
as Spark DataFrame jobs.  Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the whole pipeline and the work scales with the
cluster.
"""

import sys

from pyspark import cloudpickle

# Python folds and UDFs of this package travel with each task by value, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from stockbook.schema import BUSINESS_TABLES, COMMAND_TABLES, Tables, load_tables

__all__ = ["BUSINESS_TABLES", "COMMAND_TABLES", "Tables", "load_tables"]
