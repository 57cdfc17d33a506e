"""Jobs for the sign-up service's change log and outbox, and reconciliation between the two."""
