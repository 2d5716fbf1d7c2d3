"""Customer features and segments for a children's reading subscription, on PySpark."""
