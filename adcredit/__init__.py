"""Marketing attribution and ad-spend analytics on Spark.

The library credits each visitor to their last paid ad click, joins the credited
visits to ad-platform spend per day and UTM tag, and reports unit costs, return on
investment, profit rankings, time to purchase, traffic quality and the relation
between ad spend and organic traffic.

Layout:

* ``sources``   -- declared schemas, readers (files or JDBC), report CSV export,
                   stored-table helpers.
* ``functions`` -- Column builders shared by the operators (paid rule, exact
                   rounded ratios, calendar buckets, tie-break orderings).
* ``operators`` -- DataFrame -> DataFrame transformations; they never collect,
                   cache or change session settings.
* ``plans``     -- end-to-end jobs: read the tables, run operators, store or
                   export the result and return it as a DataFrame.
* ``streaming`` -- Structured Streaming and incremental batch jobs that keep the
                   stored tables current as rows arrive.
"""

__version__ = "0.1.0"
