"""vigie: post-stream sentiment analytics and referee-activity reporting on Spark.

Every job is a plain function over DataFrames so that it composes with
``DataFrame.transform`` and runs unchanged on a laptop or a cluster.

* ``functions``  -- native Column expressions (text cleaning, French dates, amounts, ...)
* ``sources``    -- readers and writers (CSV corpus, topic records, scored folder, match tables)
* ``operators``  -- DataFrame -> DataFrame jobs (reports, rankings, joins, classifiers)
* ``streaming``  -- Structured Streaming jobs (windowed indicators, alerts, scoring service)
* ``plans``      -- end-to-end jobs that read a folder of tables and return one result
"""

__version__ = "0.1.0"
