"""Spark-native auditing and brand analytics for retail receipt data.

The library works on two kinds of input:

* raw JSON exports of users and receipts (one JSON document per line), which it
  parses, normalises, quarantines and audits for data-quality problems;
* a relational star of receipts, receipt item lines, brands and users, over
  which it ranks brands by period, month over month and by the spend of
  recently created users.

Every operator takes and returns Spark DataFrames and is built from Spark's own
expressions, so Catalyst plans the work and results stay distributed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
