"""Multi-step operators over DataFrames, grouped by subject."""
