"""meteolake: weather-observation streams and history, built on Spark DataFrames.

The library collects provider responses, publishes and decodes observation
messages, keeps a checkpointed history table and answers the questions a
monitoring view and a data team ask of it: newest readings, current
conditions, pages, per-place statistics, sequences and data-quality reports.

Every job is a DataFrame plan over whole tables or streams; nothing is
collected to the driver.
"""

import sys

from pyspark import cloudpickle

from meteolake.schema import FIELDS, MEASURES

# Python code run inside tasks (the name-key UDF, per-partition functions)
# is shipped with the job by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["FIELDS", "MEASURES"]
