"""sigmaline: statistical process control for sensor readings, on Spark.

The package turns raw thickness readings into daily control limits, judges
every reading against an individuals chart and an X-bar chart, and renders
alerts into notifications. Batch jobs use the DataFrame API; the live job
uses Structured Streaming with one keyed state operator.

Layout:
    functions/  column expressions (parsing, rounding, JSON fields)
    sources/    decoders for the stored tables, lake and baseline files
    operators/  DataFrame -> DataFrame steps (limits, numbering, judging, ...)
    streaming/  the stateful stream detector
    plans/      runnable jobs: one function per job taking (spark, tables_dir)
"""

import sys

from pyspark import cloudpickle

# Python callbacks (the stream state function, delivery senders) run on
# executors. Pickling this package by value ships their code with the task,
# so executors do not need sigmaline installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
