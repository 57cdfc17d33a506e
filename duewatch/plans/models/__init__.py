"""Machine learning models for missed payments, outreach outcomes and customer segmentation."""
