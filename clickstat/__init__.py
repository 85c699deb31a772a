"""Click-through analytics on Spark: profile a log, encode features, train, score and monitor."""
