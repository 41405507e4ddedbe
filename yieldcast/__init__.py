"""yieldcast: crop-yield analytics on Spark.

Historical district crop statistics arrive as a wide file or as JSON messages
on a topic. yieldcast reshapes them into one row per district, year and crop,
joins state rainfall, derives soil indices, fits and evaluates a linear yield
model with MLlib, and scores a stream of field readings with Structured
Streaming into a checkpointed Parquet table.
"""

__version__ = "0.1.0"
