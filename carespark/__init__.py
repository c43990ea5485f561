"""Clinical quality measures and readmission analytics on Spark.

The package turns a raw electronic-health-record export (patients, encounters,
conditions, observations, medications, procedures) into typed staging
relations, inpatient stays with 30-day unplanned readmission outcomes, yearly
quality measures, data-quality checks, reconciliation reports and
cross-validated readmission risk models.  Every step is a Spark DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
