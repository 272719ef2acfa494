"""Table-level operators: each takes and returns DataFrames.

* :mod:`scope` -- which matters and entries a repair touches;
* :mod:`repair` -- reflagging, fee totals, summary merges and drift;
* :mod:`reports` -- affected bills, time listings and their difference;
* :mod:`feed` -- file-level checks of invoice feeds;
* :mod:`lookups` -- voucher checks against master data;
* :mod:`trust` -- sequential acceptance of trust vouchers;
* :mod:`verdicts` -- voucher verdicts, import outcomes and the reject log;
* :mod:`build` -- numbering and the records of an imported batch;
* :mod:`ordering` -- scalable in-order numbering and running totals.
"""
