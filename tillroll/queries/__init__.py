"""Entry points for all jobs and reports, with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables defined in :mod:`tillroll.sources.dataset` and is never modified.
Queries that write tables use a scratch warehouse; to persist the output, call the underlying job with
your own warehouse. Queries expressible in SQL have a reference implementation in ``sql/<name>.sql``.
"""
