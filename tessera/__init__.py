"""tessera: corpus analytics, enrollment reports and replica reconciliation
as Spark DataFrame jobs.

Subpackages:

* ``sources``   readers and writers: text folders, word lists, postings,
                tab-separated and comma-separated text, operation logs,
                partitioned, relational and document rosters.
* ``functions`` column expressions: tokenizing, stemming, lenient parsing.
* ``operators`` DataFrame-to-DataFrame operators for the three workloads.
* ``plans``     the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` incremental versions of the jobs on Structured Streaming.

The few Python functions that run inside tasks (the stemmer and the
ordered replay of a key's operations) live in this package.  It is
registered for pickling by value, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
