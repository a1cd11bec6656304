"""Incremental and streaming jobs.

* :mod:`fundlake.streaming.nav_merge` merges newly landed NAV files into the
  stored clean daily NAV table, commit by commit, restartable.
* :mod:`fundlake.streaming.latest_nav` keeps a latest-NAV table per fund from a
  stream of NAV payload files.
* :mod:`fundlake.streaming.transactions` streams landed transaction files into
  the cleaned transaction table (exactly once per line) and into monthly flows.
* :mod:`fundlake.streaming.landed_transactions` cleans landed CSV files of
  transactions, whatever their header spelling, into one stored table.

The streams use the Structured Streaming file source and ``foreachBatch``
sinks whose writes are keyed by batch id (see :mod:`fundlake.streaming.store`).
"""
