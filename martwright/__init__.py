"""martwright: customer, order and payment marts built as Spark jobs.

The package turns a shop's raw exports (customers, orders, payments), the
payment CSV files that arrive after the export, and a feed of order status
changes into staging tables, two marts and a set of quality and revenue
reports. Every model is a plain DataFrame transformation; storage policies
(build always, build if absent, dated snapshots) wrap the models without
changing them.

Layout:

- ``functions``: column expressions (money, statuses, snapshot keys, CSV lines)
- ``sources``: table readers with declared schemas, CSV scan/sink/export
- ``operators``: staging models, aggregates, joins, marts, reports, upserts,
  the status feed and the learned models
- ``plans``: stored tables, snapshots and whole-pipeline runs
- ``streaming``: Structured Streaming versions of the incremental jobs
"""

__all__ = ["schemas"]
