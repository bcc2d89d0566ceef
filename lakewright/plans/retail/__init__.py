"""Decision-support reports over a retail warehouse with store, catalog and web channels.

Every report takes a session and a source, plus keyword parameters for its period and filters. Unless documented
otherwise, fact rows are not deduplicated, sums and means ignore nulls and return null if there are no non-null values,
null attribute values form their own groups, and threshold comparisons are exact.
"""
