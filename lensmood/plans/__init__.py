"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

A query wires input tables to operators and jobs. Queries that run a job give it a new scratch
directory and return the output written there. To persist results, call the job directly with an output path.
"""
