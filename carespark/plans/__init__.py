"""The jobs of the warehouse, as functions from DataFrames to DataFrames.

* :mod:`~carespark.plans.staging` - typed staging relations.
* :mod:`~carespark.plans.stays` - inpatient stays, next admissions, onsets.
* :mod:`~carespark.plans.readmissions` - index stays and the readmission mart.
* :mod:`~carespark.plans.measures` - yearly quality measures.
* :mod:`~carespark.plans.quality` - declared data tests and the quality gate.
* :mod:`~carespark.plans.reconcile` - source-to-warehouse reconciliation.
* :mod:`~carespark.plans.risk` and :mod:`~carespark.plans.metrics` -
  readmission risk models and their evaluation.
"""
