"""ledgerflow: retail-banking data jobs on Apache Spark.

Raw landing tables are cleansed into typed curated tables; loan measures,
search, detail and dashboard queries, data-quality rule suites and
referential-integrity checks run as DataFrame plans over them.
"""
