"""cabcast: taxi trips and the weather they happened in, as Spark jobs.

The package lands raw trip records, weather payloads and the zone lookup,
checks them, builds a star schema in New York local time, matches each trip
to its nearest weather report with a bucketed time join, and answers how
rain, rush hour and temperature change the number of rides per hour.

Modules:

* ``sources``   readers for the landed tables, payload flattening, CSV text
                parsing and the landing writers.
* ``functions`` column expressions: time zones, calendar fields, text
                normalisation, descriptive statistics.
* ``operators`` reusable relational operators Spark lacks: the bucketed time
                join (nearest, as-of, band, trailing window), gaps and
                islands, fixed-effects least squares.
* ``plans``     the star schema, analyses, profiling and quality checks, as
                DataFrame-to-DataFrame functions.
* ``streaming`` Structured Streaming ingest and monitoring jobs.
* ``jobs``      one function per job taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
