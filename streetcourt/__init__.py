"""streetcourt: Spark jobs over parking-ticket feeds and basketball shot logs.

The package is organised the way the work flows:

* ``functions``  - native column expressions (time, color and name cleaning, number parsing)
* ``sources``    - readers and writers (Parquet tables, header CSV, LIBSVM text)
* ``operators``  - DataFrame-to-DataFrame building blocks (rates, flags, profiles, clustering)
* ``plans``      - end-to-end jobs that compose the operators into reports
* ``streaming``  - Structured Streaming versions of the feed jobs

Every operator returns a lazy DataFrame; only model fitting, sinks and a few scalar
statistics run eagerly.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
