"""The transcript extract read from a relational database.

Where the star schema lives in a database rather than in files, the feature
job reads the same extract (segment text with its video's uid and times)
through JDBC.  The read is split into ranges of the segment id so each task
pulls its own slice in parallel; the bounds come from one small query, and
the database evaluates the join and the column list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACT_QUERY = (
    "SELECT s.id AS segment_id, v.video_uid, s.text, s.t_start, s.t_end "
    "FROM segment s JOIN video v ON s.video_id = v.id")


def read_extract(spark: SparkSession, url: str, properties: dict[str, str],
                 partitions: int = 64, query: str = EXTRACT_QUERY) -> DataFrame:
    """The joined extract, read in ``partitions`` id ranges.

    ``properties`` holds the driver class and credentials; they are passed
    to Spark's JDBC source as given.
    """
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(segment_id) AS lo, MAX(segment_id) AS hi "
                                   f"FROM ({query}) q) b", properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, f"({query}) q", properties=properties)
    return spark.read.jdbc(url, f"({query}) q", column="segment_id",
                           lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=partitions, properties=properties)
