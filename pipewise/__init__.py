"""pipewise: failure-risk and renewal planning for water-main networks on Spark.

Every public function takes and returns Spark DataFrames keyed by
``network_id``, so one job serves any number of networks.  The layout is:

* ``sources``   -- read, conform and publish the raw inventory tables
* ``functions`` -- column expressions (consequence, cost, projection, hazard)
* ``operators`` -- grading, scoping, reports, ranking, renewal and the model
* ``plans``     -- ready-made jobs of ``(spark, root)`` over a folder of tables
* ``streaming`` -- incremental ingestion of the failure log
"""

__version__ = "0.1.0"
