"""Customer segmentation by profile hierarchy, risk-pricing tier and target whitelist."""
