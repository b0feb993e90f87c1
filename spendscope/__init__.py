"""spendscope: purchase-order analytics on Spark.

Reads raw order lines (CSV drops or the typed warehouse table), validates
and coerces them, derives spend, savings, lead-time, defect and compliance
features, and computes the dashboard KPIs, notebook reports, data-quality
figures and Pareto analysis as lazy DataFrame-in, DataFrame-out jobs.
"""
