"""Structured Streaming jobs that update tables incrementally as files arrive.

Re-scraped rows can arrive arbitrarily late, so no watermark would be safe. Running totals are
therefore stored in append-only tables, where historical days add no cost to a batch.
"""
