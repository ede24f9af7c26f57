"""Reports on revenue, users and feed health.

Unless noted otherwise, functions take the output of `operators.dedupe.clean_events`, and dates are in the business
time zone. Clock skew is never corrected.
"""
