"""Marketing-funnel analytics for education brands, built on PySpark.

The package cleans CRM enrolments and lead touches, flattens nested web-analytics
events, keeps date-partitioned tables current through trailing-window reloads and
publishes conversion reports, all as DataFrame plans that Spark optimises and runs.

Layout:

- ``functions``: column expressions (contact cleaning, hashing, time parsing,
  event-parameter lookups, rates and formatting).
- ``operators``: DataFrame operators (funnel aggregates, rolling windows, identity
  matching, quantiles, top-k, connected components).
- ``sources``: readers and writers (daily event shards, JDBC extract, landing,
  date-window replacement, published views).
- ``plans``: the datasets and reports themselves.
- ``streaming``: continuous versions of the stateless loads and the daily funnel.
- ``jobs``: one entry point per report, taking a session and a data folder.
"""

__version__ = "0.1.0"
