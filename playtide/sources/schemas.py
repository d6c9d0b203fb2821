"""Explicit schemas for the raw inputs, which avoid the extra scan needed for schema inference."""

PRICE_RECORD = """STRUCT<
    itad_game_id STRING, timestamp STRING, shop STRUCT<id INT, name STRING>,
    deal STRUCT<
        cut INT,
        price STRUCT<amount DECIMAL(10,2), amount_int INT, currency STRING>,
        regular STRUCT<amount DECIMAL(10,2), amount_int INT>>>"""

REVIEW_SUMMARY = """STRUCT<
    total_positive INT, total_negative INT, total_reviews INT,
    review_score INT, review_score_desc STRING>"""

# The store API nests playtime fields under the review's author; they are flattened in the landing zone.
REVIEW_FIELDS = """
    recommendationid STRING, timestamp_created BIGINT, timestamp_updated BIGINT,
    voted_up BOOLEAN, votes_up INT, weighted_vote_score STRING, steam_purchase BOOLEAN,
    received_for_free BOOLEAN, written_during_early_access BOOLEAN"""
PLAYTIME_FIELDS = "playtime_at_review INT, playtime_forever INT"

CRITIC_REVIEW = """STRUCT<
    review_id STRING, game STRUCT<id BIGINT>, published_date STRING, language STRING,
    np_score DECIMAL(18,3), score DECIMAL(18,3), score_format STRUCT<base DECIMAL(18,3)>,
    median_at_review DECIMAL(18,3), outlet STRUCT<id INT, name STRING>,
    platforms ARRAY<STRUCT<name STRING>>>"""

RAW_SCHEMAS = {
    "tracked_games": """
        steam_app_id BIGINT, game_name STRING, is_active STRING,
        steam_release_context STRING, context_note STRING,
        overrides ARRAY<STRUCT<
            source STRING, source_game_id STRING, status STRING, note STRING>>""",
    "app_list": "appid BIGINT, name STRING",
    "backfill_readings": """
        steam_app_id BIGINT, recorded_at TIMESTAMP, player_count BIGINT,
        data_resolution STRING, ingested_at TIMESTAMP, source_file STRING""",
    "hourly_readings": """
        appid BIGINT, game_name STRING, player_count BIGINT, recorded_at TIMESTAMP,
        source_file STRING""",
    "monthly_players": """
        steam_app_id BIGINT, source STRING, month_label STRING, avg_players STRING, gain STRING,
        gain_pct STRING, peak_players STRING, fetched_at_utc TIMESTAMP""",
    "price_fetches": f"""
        source_file STRING, steam_app_id BIGINT, fetched_at_utc TIMESTAMP, total_records BIGINT,
        records ARRAY<{PRICE_RECORD}>""",
    "review_fetches": f"""
        source_file STRING, steam_app_id BIGINT, fetched_at TIMESTAMP,
        query_summary {REVIEW_SUMMARY},
        reviews ARRAY<STRUCT<{REVIEW_FIELDS}, {PLAYTIME_FIELDS}>>""",
    "detail_fetches": """
        source_file STRING, steam_app_id BIGINT, fetched_at_utc TIMESTAMP, data STRING""",
    "critic_fetches": f"""
        source_file STRING, steam_app_id BIGINT, opencritic_id STRING, fetched_at_utc TIMESTAMP,
        reviews ARRAY<{CRITIC_REVIEW}>""",
    "api_responses": """
        response_id BIGINT, source STRING, run_at TIMESTAMP, steam_app_id BIGINT, page_no INT,
        fetched_at TIMESTAMP, http_status INT, body STRING, error STRING""",
    "ingestion_log": """
        run_id STRING, run_timestamp TIMESTAMP, source STRING, stage STRING, game_id STRING,
        status STRING, http_status INT, error_message STRING, rows_affected INT""",
    "stage_log": """
        write_id BIGINT, run_id STRING, flow_name STRING, stage STRING, status STRING,
        started_at TIMESTAMP, finished_at TIMESTAMP, records_in INT, records_out INT,
        error_message STRING, run_results STRING""",
}
