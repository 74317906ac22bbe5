"""eventworks: clickstream, log, sensor, payment, credit, change-log and graph jobs on Spark.

Every job is a plain function from DataFrames to a DataFrame, so it composes with
``df.transform`` and runs unchanged from a laptop to a large cluster.  Each job also has a
``*_query(spark, data_dir)`` runner that reads the job's input tables from a folder of
Parquet files and returns the result without collecting it.
"""

__version__ = "0.1.0"
