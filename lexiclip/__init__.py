"""lexiclip: a Spark-native pipeline that turns video transcripts into a
language-learning dataset and analyses it.

Subpackages:

* ``functions``  column expressions (time codes, uids, readability, JSON recovery)
* ``sources``    readers and writers (stored tables, SubRip, speech-recognition
                 JSON, upload notices, CSV, JDBC, WebVTT, archives)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs over a folder of stored tables, ``job(spark, root)``
* ``streaming``  Structured Streaming intake and job-state tracking
"""

__version__ = "0.1.0"
