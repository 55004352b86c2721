"""twinledger: baseline-versus-candidate reconciliation on Spark.

Given an earlier (baseline) and a new (candidate) run of an airline ticket
settlement system, twinledger reports what differs: grouped billing totals,
per-ticket balances, processing status, and the fixed-width HOT and CSI output
files down to the field.  Every operator is a lazy DataFrame transformation, so
Catalyst plans the whole comparison and Spark distributes it.

Modules:
    sources    readers and writers: tables, record lines, layouts, manifests
    functions  column helpers shared by the operators
    operators  reconciliation operators (billing, balance, files, status)
    plans      ready-made jobs that run a whole report over a table folder
    streaming  incremental status monitoring with Structured Streaming
"""

__all__ = ["config"]
