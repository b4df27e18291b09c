"""Reconcile the MySQL (left) and PostgreSQL (right) ledgers and certify metrics against them."""
