"""Models trained on event data.

Feature aggregation and training run in Spark. The fitted parameters are small, so they are stored as JSON and
applied as native column expressions. Scoring therefore needs neither a shuffle nor a Python UDF.
"""
