"""churnwise: customer churn and retention analytics on Spark.

The package cleans customer and subscriber tables, rolls payment and listening
events up to one row per subscriber, trains and calibrates classifiers with
Spark ML, scores tables and streams, evaluates and explains predictions, and
turns churn probabilities into risk tiers and budgeted contact lists.

Layout:

* ``sources``   - table readers and writers, JSON request parsing, model bundles
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame -> DataFrame building blocks
* ``ml``        - Spark ML estimators and fitting helpers
* ``plans``     - end-to-end jobs of ``(spark, data_dir)`` that read the tables
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
