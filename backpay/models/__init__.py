"""Models that suggest values for missing data. Their estimates are kept separate from confirmed facts.

Both models are count tables, so training is a single aggregation, holding out examples is a
subtraction, and results are exactly reproducible across runs.
"""
