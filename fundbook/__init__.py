"""fundbook: Spark jobs for a fundraiser shop's sales ledgers.

The shop sells through two channels: online orders (carts, checkouts, orders,
order lines, payments) and in-person booth shifts (shift sales, electronic
takings, a roster of shifts worked).  Stock is bought and logged in a
purchases ledger.  This package turns those tables into the reports, exports
and ledger changes the shop needs, as lazy DataFrame plans that Spark can run
on one laptop or a large cluster.

Layout:

* ``sources``   table schemas, readers, snapshot and CSV writers
* ``functions`` column expressions (collation keys, money, dates, text)
* ``operators`` DataFrame-in, DataFrame-out building blocks by subject
* ``plans``     runnable jobs ``job(spark, tables_dir, ...)`` built from them
* ``streaming`` Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
