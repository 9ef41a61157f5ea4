"""gaugeline: infrastructure sensor telemetry processing on Spark.

Packets from bridge, water, gas, heat and drain sensors are unpacked into
readings, joined to the configuration in force, cleaned of spikes, corrected
by calibration offsets, graded against alarm thresholds, throttled, kept as
per-sensor recent series and history, and audited for data quality, in batch
and as Structured Streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions with the tasks that run them, so Python
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
