"""huella: a Spark-native greenhouse-gas emissions warehouse.

Raw emissions inventories and a district boundary file are staged,
conformed into a star schema (time, place, gas, sector, data source,
emission type and unit), converted to tonnes of CO2-equivalent and then
reported on, forecast and mined -- all as DataFrame, SQL and MLlib jobs.

Entry points:

* :mod:`huella.jobs` -- one function per job, ``job(spark, input_dir)``,
  returning a DataFrame over the input tables in ``input_dir``.
* :mod:`huella.plans.loads` -- full and incremental warehouse loads that
  write Parquet tables and an audit log.
* :mod:`huella.streaming.deliveries` -- apply new Climate Trace deliveries
  as they land, exactly once, with Structured Streaming.
"""

__version__ = "0.1.0"
