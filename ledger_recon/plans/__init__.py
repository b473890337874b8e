"""Reconciliation jobs and the analyses built on them, as DataFrame plans."""
