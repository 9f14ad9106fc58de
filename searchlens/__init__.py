"""Search analytics on Spark.

A library of DataFrame functions that turn a marketplace search log, its
visitors and its search-credited checkouts into dashboard tables: term volume
buckets, a daily usage funnel and a daily per-term dashboard, plus the audits,
rollups and term analytics that a search team runs beside them.
"""

from searchlens.config import SearchConfig

__all__ = ["SearchConfig"]
