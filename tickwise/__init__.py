"""tickwise: market-data metrics on Spark.

From trade logs and shares-outstanding logs, held as tables or arriving as
streams, tickwise computes traded worth per ticker and overall, price highs
and lows, market capitalisation and weighted index levels, each as a current
snapshot and as a changelog of updates.  It also lands and publishes keyed
logs, quarantines bad records, throttles index updates, routes submitted
trades and matches them to their acknowledgements.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and the same code serves batch
and streaming inputs where the semantics allow.
"""

__version__ = "0.1.0"
