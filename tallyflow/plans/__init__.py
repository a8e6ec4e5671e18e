"""The named jobs.  Each function takes ``(spark, tables_dir)`` and returns a DataFrame.

Modules: ``words`` (corpus word counts), ``scores`` (course-score file),
``ratings`` (film ratings, titles and viewers), ``films`` (titles and viewer
accounts, registered SQL functions, save modes), ``usage`` (product-usage
log), ``topics`` (batch jobs over the message log), ``cells`` (wide-column
cell store), ``pages`` (web-page titles), ``skew`` (skew-resistant
aggregation, joins and samples), ``counters`` (packed counters, word
counters).
"""
