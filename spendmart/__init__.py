"""spendmart: Spark jobs that turn public-spending feeds into checked star schemas.

Two feeds are handled: daily zipped CSV deliveries of government taxi rides and a
paginated JSON API of public expenses.  Each feed is loaded into a raw table by a
budgeted, typed, keyed upsert; from the raw tables the jobs build dimensions, facts
and quality gates.  Every step is a DataFrame plan that Spark partitions and shuffles.
"""

__version__ = "0.1.0"
