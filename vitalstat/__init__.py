"""Country-level health and economy analytics on Apache Spark.

The package lands raw feed files, ingests them incrementally into raw
("bronze") tables with Structured Streaming, cleans them into typed
("silver") tables, profiles them for completeness and duplicates, and
joins daily outcomes with annual indicators for cross-country analysis.

Subpackages:

* ``functions`` - column expressions that parse and normalise raw text.
* ``sources``   - readers for stored tables and landed files.
* ``operators`` - ``DataFrame -> DataFrame`` transforms.
* ``plans``     - whole jobs that read a folder of tables and return a result.
* ``streaming`` - incremental ingestion and stateful stream jobs.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
