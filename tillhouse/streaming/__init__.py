"""Tables maintained by Structured Streaming.

Purchases and status events can arrive months late, be redelivered, or carry mistyped future dates. A watermark
would drop late data and be advanced too far by future dates, so no stream here uses one. Each function starts
and returns a query, which resumes from its checkpoint when restarted on the same warehouse.
"""
