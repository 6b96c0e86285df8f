"""Customer contact-data quality on Spark.

The package reads customer portfolio feeds, a person master and a phone
history, builds the customer universe (every portfolio membership matched to
its person and current phone) and applies declarative phone and e-mail rules
to it.  Everything is a lazy DataFrame transformation: nothing is collected
on the driver, and the physical plan is left to Catalyst and adaptive query
execution.

Sub-packages:

* ``functions``  -- column expressions shared by every rule (id parsing,
  change day, phone text, patterns, domain labels).
* ``sources``    -- readers for delimited text, Parquet and Excel workbooks.
* ``sinks``      -- stage, evidence and report writers.
* ``operators``  -- DataFrame-to-DataFrame building blocks.
* ``plans``      -- query plans over a folder of input tables.
* ``streaming``  -- incremental versions of the current-phone and count jobs.
"""
