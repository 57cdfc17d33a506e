"""Merchant risk: MCC lookup maintenance, exposure reports and per-merchant risk scores."""
