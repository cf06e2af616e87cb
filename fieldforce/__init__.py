"""Pharmaceutical field-sales analytics on Apache Spark.

Doctor value tiers, call planning, rep attainment and incentive pay, and monthly
product performance, built as DataFrame functions over six feeds (products, reps,
hcps, assignments, calls, prescriptions). Start with ``fieldforce.plans.jobs`` for
ready-to-run jobs, ``fieldforce.plans.commercial.CommercialAnalysis`` for a shared set
of results, or the operators in ``fieldforce.operators`` for single steps.
"""

__version__ = "0.1.0"
