"""tendero: a retail star-schema warehouse on Spark.

It builds the calendar, keeps product, customer, store and employee history as
type-2 slowly changing dimensions, loads validated till lines into the sales
fact from batches or file streams, and reports on sales, customers, stock,
budgets and load runs. Every operator is a DataFrame function planned by
Catalyst; jobs in ``tendero.jobs`` wire them to Parquet tables under a root
folder.
"""

__version__ = "0.1.0"
