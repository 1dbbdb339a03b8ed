"""Built-in queries over a folder of Parquet tables.

Each query takes a SparkSession and the input folder, and returns a DataFrame. Queries that also
write files accept an `output` folder, which defaults to a path under the shared
`spark.checkpoint.dir`.
"""
