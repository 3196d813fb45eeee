"""tagwave: hashtag trend boards on Spark.

Extracts hashtags from short text posts, counts them over sliding time
windows and ranks the top tags overall, per language and per feed.  The
same DataFrame operators serve batch jobs and Structured Streaming.  On top
of the boards the package renders the published JSON and text messages,
joins language catalogs, tracks board changes, holds last-known boards,
raises idle-feed alerts and checks the relay's message log.

Every operator takes and returns DataFrames; nothing is collected to the
Spark driver except scalar bounds (first and last tick of a range).
"""

__version__ = "0.1.0"
