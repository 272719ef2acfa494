"""ledgerkit: Spark jobs for a law firm's time-and-billing and accounts-payable data.

The library repairs wrongly flagged time entries across the related ledgers,
recomputes the stored fee summaries, produces review reports, and turns raw
invoice feeds into validated, numbered voucher batches with G/L and expense
distributions.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own column expressions, so Catalyst plans the joins, pushes the
filters into the Parquet scans and runs the work on the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
