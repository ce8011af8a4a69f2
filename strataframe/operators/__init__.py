"""Generic table operators that take and return DataFrames, independent of any specific table.

All operators treat NaN as missing and exclude row key columns from statistics unless they are
requested by name. Measure columns may have any name. Grouping column names must not collide with
output columns such as `n` or `value`, and names starting with `_` are reserved for internal use.
"""
