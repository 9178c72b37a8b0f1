"""Data-quality checks. Each `check_*` function returns the rows or groups that violate its rule.

As in SQL, a comparison that evaluates to null passes, unless a check documents otherwise.
`suite` runs a configured list of checks and reports their failures.
"""
