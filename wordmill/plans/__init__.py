"""End-to-end jobs.  Each job takes ``(spark, data_dir)`` where ``data_dir``
holds one Parquet table per name, and returns its result as a DataFrame.
Jobs that are asked to keep their outputs write them under the shared folder
(see ``wordmill.session``)."""
