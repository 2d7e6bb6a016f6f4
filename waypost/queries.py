"""Registry of all available queries. Each takes (spark, data_dir) and returns a DataFrame."""

from waypost.plans.channels.audiences import (
    channel_overlap,
    co_subscriber_reach,
    similar_subscribers,
    zone_top_channels,
)
from waypost.plans.friends.nearby import (
    nearby_user_counts,
    nearest_users,
    repeated_encounters,
    user_hotspots,
)
from waypost.plans.friends.suggestions import (
    friend_backtest,
    friend_candidate_funnel,
    friend_mutual_contacts,
    friend_top_suggestions,
)
from waypost.plans.graph.contacts import (
    contact_communities,
    contact_components,
    friend_separation,
    infer_zone_from_contacts,
    user_influence,
)
from waypost.plans.incremental.event_store import merge_feed_into_events
from waypost.plans.incremental.friend_pairs import friend_mart_changes
from waypost.plans.incremental.localities import upsert_localities
from waypost.plans.incremental.retention import purge_dormant_users
from waypost.plans.incremental.user_mart import user_mart_upsert
from waypost.plans.incremental.zone_mart import zone_mart_incremental
from waypost.plans.ingest.flat_layer import (
    flat_event_layer,
    flat_events,
    located_events,
    message_scan,
)
from waypost.plans.ingest.place_files import gazetteer, load_place_files
from waypost.plans.ingest.quality import (
    event_quality_report,
    feed_lateness,
    message_id_conflicts,
    swapped_coordinates,
)
from waypost.plans.ingest.staging import stage_event_sample, stage_roundtrip
from waypost.plans.marts.audit import mart_audit
from waypost.plans.marts.friends import friend_mart, near_pairs
from waypost.plans.marts.refresh import publish_mart_files, refresh_marts
from waypost.plans.marts.users import (
    act_city,
    city_stays,
    home_city,
    last_activity,
    message_cities,
    travel_log,
    user_mart,
)
from waypost.plans.marts.zones import (
    event_zones,
    nearest_place,
    zone_counts,
    zone_events,
    zone_mart,
    zone_mart_all_events,
    zone_users,
)
from waypost.plans.models.channels import channel_recommendations
from waypost.plans.models.forecast import zone_activity_forecast
from waypost.plans.models.friend_links import friend_link_model
from waypost.plans.models.next_zone import next_zone_model
from waypost.plans.models.segments import mobility_segments
from waypost.plans.models.zone_centres import learned_zone_centres
from waypost.plans.social import correspondents, last_locations, subscriptions
from waypost.plans.travel.journeys import (
    city_travel_flows,
    frequent_routes,
    relocations,
    round_trips,
)
from waypost.plans.travel.points import (
    fill_missing_locations,
    impossible_travel,
    user_mobility,
)
from waypost.plans.travel.snapshots import user_city_snapshots
from waypost.plans.zones.activity import (
    event_density_grid,
    locality_activity,
    zone_activity_spikes,
)
from waypost.plans.zones.audience import (
    zone_active_users,
    zone_retention,
    zone_visitors,
)
from waypost.plans.zones.local_time import (
    commuter_flows,
    event_timezones,
    timezone_mismatches,
    user_local_time,
    zone_local_hours,
)
from waypost.plans.zones.message_flows import zone_message_flows
from waypost.plans.zones.sketches import (
    zone_distance_quantiles,
    zone_heavy_senders,
    zone_users_approx,
)
from waypost.streaming.social import stream_friend_suggestions, stream_reaction_reach
from waypost.streaming.users import (
    stream_last_locations,
    stream_travel_log,
    stream_user_sessions,
)
from waypost.streaming.zones import stream_zone_counts, stream_zone_events

_ALL_QUERIES = (
    # Marts
    user_mart,
    message_cities,
    city_stays,
    act_city,
    home_city,
    travel_log,
    last_activity,
    zone_mart,
    zone_mart_all_events,
    event_zones,
    zone_events,
    nearest_place,
    zone_counts,
    zone_users,
    friend_mart,
    near_pairs,
    refresh_marts,
    publish_mart_files,
    mart_audit,
    correspondents,
    last_locations,
    subscriptions,
    # Ingestion and audits
    flat_event_layer,
    flat_events,
    message_scan,
    located_events,
    load_place_files,
    gazetteer,
    event_quality_report,
    message_id_conflicts,
    swapped_coordinates,
    feed_lateness,
    stage_event_sample,
    stage_roundtrip,
    # Incremental updates
    merge_feed_into_events,
    purge_dormant_users,
    friend_mart_changes,
    upsert_localities,
    user_mart_upsert,
    zone_mart_incremental,
    # Zones
    zone_activity_spikes,
    locality_activity,
    event_density_grid,
    zone_active_users,
    zone_retention,
    zone_visitors,
    user_local_time,
    event_timezones,
    zone_local_hours,
    commuter_flows,
    timezone_mismatches,
    zone_message_flows,
    zone_users_approx,
    zone_distance_quantiles,
    zone_heavy_senders,
    # Travel
    city_travel_flows,
    round_trips,
    frequent_routes,
    relocations,
    user_mobility,
    impossible_travel,
    fill_missing_locations,
    user_city_snapshots,
    # Friends
    nearby_user_counts,
    nearest_users,
    user_hotspots,
    repeated_encounters,
    friend_candidate_funnel,
    friend_top_suggestions,
    friend_mutual_contacts,
    friend_backtest,
    # Channels
    zone_top_channels,
    channel_overlap,
    similar_subscribers,
    co_subscriber_reach,
    # Contact graph
    contact_components,
    contact_communities,
    user_influence,
    friend_separation,
    infer_zone_from_contacts,
    # Models
    channel_recommendations,
    zone_activity_forecast,
    friend_link_model,
    next_zone_model,
    mobility_segments,
    learned_zone_centres,
    # Streams
    stream_reaction_reach,
    stream_friend_suggestions,
    stream_last_locations,
    stream_travel_log,
    stream_user_sessions,
    stream_zone_events,
    stream_zone_counts,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
