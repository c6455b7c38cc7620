"""Translation rules that derive each laboratory activity from the audit trail.

Rules are lazy DataFrame transformations. ``events`` is the audit trail and ``access`` is the case
access log; both have a ``happened_at`` column. IDs may be of any numeric type. Code matching is
exact, including case and whitespace.
"""
