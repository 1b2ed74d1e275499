"""tablewash: staged-CSV cleaning, profiling and reporting as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  column expressions (text parsing, sanitising) and scan helpers
* ``sources``    table readers, CSV readers/writers, CSV-text parsing, catalogs
* ``operators``  generic DataFrame -> DataFrame cleaning, dedup, imputation,
                 audit, report and profiling operators
* ``plans``      dataset-specific jobs and queries built from the operators
* ``streaming``  Structured Streaming versions of the staging and counting jobs
"""

__version__ = "0.1.0"
