"""Column names shared across the library.

A *feed* is identified by report type, client and provider. A *run* is one scrape of a feed.
"""

FEED_KEY = ["report_type", "client", "provider"]
FEED_DAY_KEY = [*FEED_KEY, "daily"]

# Run ids are not unique across clients, so the key must include the client.
RUN_KEY = ["report_type", "client", "run_id"]
RUN_DAY_KEY = [*RUN_KEY, "daily"]
SOURCE_RUN_ID = "historical_execution_result_id"

# Measure column names, spelled as the warehouse and its downstream consumers expect.
POS_QTY = "scrapper_pos_qty"
POS_SALES = "scrapper_pos_sales"
ON_HAND = "scrapper_curr_on_hand_qty"
ROW_COUNT = "scrapper_rows"

MEASURES = [POS_QTY, POS_SALES, ON_HAND]
TOTALS = [*MEASURES, ROW_COUNT]
