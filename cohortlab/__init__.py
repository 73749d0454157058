"""cohortlab: student-activity analytics and small explainable models on Spark.

Every operator takes DataFrames and returns DataFrames. The heavy work
(scans, parsing, grouping, joins) runs on Spark; only model-sized results
(a covariance matrix, a few tree splits, a handful of class priors) ever
reach the driver.
"""

__version__ = "0.1.0"
