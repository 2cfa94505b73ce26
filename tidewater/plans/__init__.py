"""Named jobs.  Each is a function of ``(spark, data_dir)`` returning a DataFrame
over the tables stored in ``data_dir``; the SQL constants beside them state the
same result in portable SQL and serve as test references."""
