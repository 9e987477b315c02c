"""Census and household-survey microdata analytics on Spark.

The package turns census microdata (persons, households, dwellings, zones and
communes) into per-zone demographic constraint tables, prepares and
deduplicates survey intake, and runs an income study (quantiles, histograms,
boxplots, kernel densities, correlations and least-squares models) as plain
DataFrame transformations that Spark plans, partitions and shuffles.

Layout:

* ``sources``    reading tables with declared schemas, SQL files, JDBC.
* ``functions``  column expressions (safe casts, commune codes, text cleanup,
                 distribution functions).
* ``operators``  generic table operations (banded counts, skew-aware joins,
                 exact quantiles, distribution summaries, correlation, OLS,
                 latest-version deduplication, keyed merges).
* ``plans``      the census, survey and income jobs built from operators.
* ``streaming``  Structured Streaming versions of the census tabulation and
                 the survey intake.
"""

__version__ = "0.1.0"
