"""feedlane: Spark jobs for a feed of wiki change events carried on a message log.

The package reads the change topic as landed records (the envelope of key, value, topic, partition,
offset and timestamp), classifies and re-keys the JSON payloads, counts them in all-time and tumbling
window totals with an exact no-grace lateness rule, publishes the totals as keyed changelogs, and
keeps a document index up to date with replay-safe upserts. Every operator is a DataFrame transform,
so the same code serves batch backfills and Structured Streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Ship the package's Python helpers to executors by value, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
