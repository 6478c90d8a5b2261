"""DataFrame-to-DataFrame transformations.

Terminology used in this package: an *attempt* is a row of the response table; rows with the same
``response_id`` are duplicates. A *page* is an attempt with a domain and a 2xx status. A *site* is
a lowercased domain, and its *stack* is the set of technologies on its latest page. A *vector* is
the part of a page that a rule searches, and the rule's *needle* is the substring to match.
"""
