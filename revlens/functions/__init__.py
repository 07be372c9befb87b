"""Column builders: expressions that compose inside select/withColumn/agg."""
