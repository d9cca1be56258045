"""lendmart: a Spark-native lending warehouse.

Loads statistics extracts, exchange-rate report sheets and a loan fact; conforms them
into typed, audited layers (raw, staging, dwh, mart); converts loan amounts from USD to
AUD at monthly mean rates; and publishes monthly marts that set portfolio figures beside
labour-force and business-turnover indicators, with profiling and reconciliation checks
at every layer. Every operation is a DataFrame transformation that Catalyst plans.
"""

__version__ = "0.1.0"
