"""DataFrame transformations.

No operator forces a broadcast. Spark broadcasts a join side only when its measured size is below
`spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
"""
