"""pleito: Spark-native reporting on large portfolios of court cases.

Raw case extracts land as bronze, are typed and cleaned into silver, and
feed gold KPI tables, portfolio analyses, cost-ledger reports, docket
movement streams and simple predictive models.  Every operator is a
function from DataFrames to a DataFrame; only the modules under
``pleito.sources`` and the jobs in ``pleito.plans`` and
``pleito.streaming`` perform writes.
"""

__version__ = "0.1.0"
