"""Accounts and cash flow: balances, savings, salaries and failed auto-debits."""
