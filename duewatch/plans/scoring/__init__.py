"""Risk scoring, portfolio reports on the score log, and evaluation against observed outcomes."""
