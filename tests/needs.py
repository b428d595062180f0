"""Required input tables for each query. Callers do not need to provide any other tables."""

from pathlib import Path

from cinestrata.registry import Query
from cinestrata.sources.inputs import INPUT_SCHEMAS

_SILVER = "certificates directors genres media media_genres media_stars stars"

# Table names (without the "stored_" prefix) -> queries that require exactly those tables.
_QUERIES_BY_TABLES = {
    "api_responses": """
        bronze_ingest response_members response_schema_drift response_validation
        stream_bronze_ingest
    """,
    f"api_responses ingestion_log raw_media {_SILVER}": "warehouse_sql_access",
    f"api_responses ingestion_log {_SILVER}": "incremental_refresh",
    "api_responses ingestion_log": "full_refresh ingestion_audit record_lineage refresh_restart",
    "certificates directors genres media media_genres media_stars rank_readings stars": """
        mart_partition_refresh
    """,
    _SILVER: """
        catalog_json_export check_foreign_keys checked_load gold_flat_mart silver_reset
    """,
    "certificates directors genres raw_media stars": "dimension_merge",
    "certificates directors media raw_media": "fact_upsert lookup_or_null",
    "certificates media": "certificate_rating_bands",
    "certificates media media_genres": "certificate_model",
    "directors genres media media_genres": "top_titles_per_genre",
    "directors media": "director_ranking gold_director_metrics",
    "directors media media_stars stars": "acting_directors director_star_partnerships",
    "directors media rank_readings": "director_metrics_update",
    "genres media media_genres": """
        approx_gross_quantiles genre_from_overview genre_keywords genre_pairs genre_year_trend
        gold_genre_metrics
    """,
    "genres media media_genres media_stars": "approx_genre_reach",
    "genres media_genres rank_readings": "stream_genre_trend",
    "genres raw_media stars": "lookup_strict",
    "ingestion_log rank_readings": "load_reconciliation stream_load_lag",
    "media": """
        critic_audience_gap director_career_trend gross_concentration gross_imputation
        gross_outliers measure_correlations overview_topics title_segments weighted_rating_chart
    """,
    "media media_genres": "catalog_cube gross_model meta_score_model",
    "media media_stars": "casting_recommendations",
    "media media_stars raw_media stars": "star_bridge_sync",
    "media media_stars stars": """
        costar_pairs similar_titles_by_cast star_career_spells star_metrics
    """,
    "media rank_readings": "readings_merge weekly_rank_movers",
    "media raw_media": "catalog_diff check_unique",
    "media_stars": """
        costar_communities costar_components costar_core degrees_of_separation star_influence
    """,
    "rank_readings": """
        approx_weekly_titles rating_history stream_daily_activity stream_latest_reading
        stream_polling_sessions stream_rank_alerts vote_forecast weekly_chart_as_of
    """,
    "raw_media": """
        approx_frequent_names approx_profile bronze_profile check_field_types check_primary_key
        duplicate_record_clusters first_records missing_patterns name_variants rating_range_filter
        raw_genre_metrics repeated_titles silver_bridges silver_dimensions silver_fact star_billing
        stream_dimension_keys stream_genre_metrics title_lookup value_counts
    """,
}

REQUIRED_TABLES = {
    query: [
        name if name in INPUT_SCHEMAS else f"stored_{name}"
        for name in table_names.split()
    ]
    for table_names, query_names in _QUERIES_BY_TABLES.items()
    for query in query_names.split()
}


def link_required_tables(query: Query, data_dir: str, parent_dir: Path) -> str:
    """Create an input directory with symlinks to only the required tables and return its path."""
    input_dir = parent_dir / query.__name__
    input_dir.mkdir()
    for name in REQUIRED_TABLES.get(query.__name__, INPUT_SCHEMAS):
        (input_dir / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    return str(input_dir)
