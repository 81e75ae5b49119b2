"""Reusable DataFrame operators from which the jobs are composed.

Any key may be heavily skewed, so operators pre-aggregate before shuffling, split large groups into
bounded chunks, and let Spark choose broadcast joins based on measured sizes.
"""
