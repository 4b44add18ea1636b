"""The jobs.  Each query function takes a SparkSession and the folder holding the
input tables (one ``<name>.parquet`` dataset per table) and returns a DataFrame;
job runners that write results take their output folders as arguments."""
