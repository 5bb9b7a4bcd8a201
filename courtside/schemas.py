"""Fixed schemas of the input tables and of the player record.

Every reader in the package applies these schemas explicitly; nothing is
inferred, so a column that is NULL everywhere still exists.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 fields of a player record, in declared order: three identity fields,
# fourteen numeric metrics and two text fields.
IDENTITY_FIELDS = ["player_id", "name", "url"]
INT_STAT_FIELDS = ["games_played"]
DOUBLE_STAT_FIELDS = [
    "points_per_game",
    "rebounds_per_game",
    "assists_per_game",
    "true_shooting_pct",
    "player_efficiency_rating",
    "box_plus_minus",
    "win_shares",
    "win_shares_per_48",
    "value_over_replacement",
]
ACCOLADE_FIELDS = ["championships", "mvp_awards", "all_star_selections", "all_nba_selections"]
TEXT_FIELDS = ["position", "years_active"]

# Fields extracted from a page: everything after the identity fields.
EXTRACTED_FIELDS = INT_STAT_FIELDS + DOUBLE_STAT_FIELDS + ACCOLADE_FIELDS + TEXT_FIELDS
RECORD_FIELDS = IDENTITY_FIELDS + EXTRACTED_FIELDS

# The fourteen numeric metrics that are era-normalised and scored, in order.
METRICS = INT_STAT_FIELDS + DOUBLE_STAT_FIELDS + ACCOLADE_FIELDS


def _field_type(name: str) -> T.DataType:
    if name in INT_STAT_FIELDS or name in ACCOLADE_FIELDS:
        return T.IntegerType()
    if name in DOUBLE_STAT_FIELDS:
        return T.DoubleType()
    return T.StringType()


RECORD = T.StructType([T.StructField(f, _field_type(f), True) for f in RECORD_FIELDS])

ROSTER = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("player_key", T.LongType()),
        T.StructField("listed_on", T.DateType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

PLAYER_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

STORED_PLAYERS = T.StructType(list(RECORD.fields) + [T.StructField("saved_at", T.TimestampType())])

PLAYER_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("record", RECORD),
    ]
)

OFFICIAL_AWARDS = T.StructType(
    [T.StructField("player_id", T.StringType())]
    + [T.StructField(f, T.IntegerType()) for f in ACCOLADE_FIELDS]
    + [T.StructField("verified_on", T.DateType())]
)

ARCHIVE_OBJECTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

PLAYER_EMBEDDINGS = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)

APP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("other_player_id", T.StringType()),
        T.StructField("k", T.IntegerType()),
    ]
)

WEIGHT_SCENARIOS = T.StructType(
    [
        T.StructField("scenario", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

TABLES = {
    "roster": ROSTER,
    "fetch_log": FETCH_LOG,
    "player_pages": PLAYER_PAGES,
    "stored_players": STORED_PLAYERS,
    "player_changes": PLAYER_CHANGES,
    "official_awards": OFFICIAL_AWARDS,
    "archive_objects": ARCHIVE_OBJECTS,
    "player_embeddings": PLAYER_EMBEDDINGS,
    "app_requests": APP_REQUESTS,
    "weight_scenarios": WEIGHT_SCENARIOS,
}
