-- After the whole stream the incremental table equals the batch purchase reconciliation.
{{purchase_reconciliation}}
