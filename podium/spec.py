"""Column layout of the athlete workload.

The operators take column names as parameters; these constants are the
athlete presets they are called with.
"""

from __future__ import annotations

# Columns of the bio dimension, in table order.
BIO_COLUMNS = (
    "athlete_id",
    "name",
    "sex",
    "born",
    "height",
    "weight",
    "country",
    "country_noc",
    "description",
    "special_notes",
)

# Columns of the results fact table, in table order.
RESULT_COLUMNS = (
    "athlete_id",
    "edition",
    "country_noc",
    "sport",
    "event",
    "athlete",
    "pos",
    "medal",
)

# Text columns the silver layer scrubs; ids and measures are left alone.
BIO_TEXT_COLUMNS = ("name", "sex", "born", "country", "country_noc", "description", "special_notes")
RESULT_TEXT_COLUMNS = ("edition", "country_noc", "sport", "event", "athlete", "pos", "medal")

# Fields of a results message, in the order the publisher writes them.
MESSAGE_FIELDS = ("country_noc", "athlete_id", "sport", "medal")

# Grouping keys and measures of the averages.
GROUP_KEYS = ("sport", "medal", "sex", "country_noc")
MEASURES = ("height", "weight")

# Batch join keys: the text id and the scrubbed country code.
BATCH_JOIN_KEYS = ("country_noc", "athlete_id")

# Output columns of gold avg_stats and of the enriched stream.
AVERAGE_COLUMNS = ("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "timestamp")

BIO_TABLE = "athlete_bio"
RESULTS_TABLE = "athlete_event_results"
GOLD_TABLE = "avg_stats"

# Columns each landing file must carry, by table.
LANDING_COLUMNS = {BIO_TABLE: BIO_COLUMNS, RESULTS_TABLE: RESULT_COLUMNS}
TEXT_COLUMNS = {BIO_TABLE: BIO_TEXT_COLUMNS, RESULTS_TABLE: RESULT_TEXT_COLUMNS}
