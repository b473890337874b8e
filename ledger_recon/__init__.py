"""Reconcile GST books against tax-portal downloads with Spark DataFrames.

Every job works per scope, a filer's return for one period
(``filer_gstin``, ``return_period``), so one Spark job reconciles any number
of filers and periods at once.
"""

SCOPE = ("filer_gstin", "return_period")
