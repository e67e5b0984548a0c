"""mensura: monthly indicator panels from spreadsheets to a star schema and a
change report, as Spark DataFrame jobs.

The package is a set of functions from DataFrames to DataFrames. Nothing runs
at import time.
"""

FLAGSHIP_INDICATOR = "Taxa de Respondidas em 5 dias Úteis"
