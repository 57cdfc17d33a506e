"""Transactions: the wire format, enrichment with merchant risk, data audits and traffic statistics."""
