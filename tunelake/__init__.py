"""tunelake: Spark-native analytics for listening logs and labelled audio features.

The package is a set of plain functions over Spark DataFrames:

* ``tunelake.sources``    readers for the landed tables, match logs, attribute lists and files;
* ``tunelake.functions``  column expressions (validation rules, reproducible random draws);
* ``tunelake.operators``  cleaning, profiling, ranking, sampling, metrics and model steps;
* ``tunelake.plans``      end-to-end jobs, one function per report, taking ``(spark, root)``;
* ``tunelake.streaming``  incremental ingestion of landed listening files.
"""

__version__ = "0.1.0"
