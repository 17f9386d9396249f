"""sluice: metadata-driven ingestion on Spark.

A job spec (a JSON array of endpoint objects) names one source and one target;
sluice reads the source as a DataFrame, applies optional reshaping steps and
writes the target, all as ordinary Spark DataFrame work. Around that core the
package offers data-quality rules and reports, quarantine of malformed input,
landing-area monitoring, ranking queries and incremental loads with Structured
Streaming.

Every function takes the caller's ``SparkSession`` and paths or DataFrames as
arguments; nothing is collected to the driver except small configuration rows.
"""

__version__ = "0.1.0"
