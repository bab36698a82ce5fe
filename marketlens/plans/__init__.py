"""End-to-end batch jobs.  Each ``*_job(spark, data_dir, ...)`` reads the tables it
needs from ``data_dir`` and returns the result as a DataFrame; jobs that also write
files put them under the session's shared work folder unless given a folder."""
