"""Every job of the library by name, as functions of (spark, root) with root the folder of tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglens.plans import geo, history, landing, logs, lookups, messages, mining, serving
from loglens.streaming import queries as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Raw log: projections, parsing and typing.
    "scan_access_log": logs.scan_access_log,
    "project_log_fields": logs.project_log_fields,
    "mask_ip": logs.mask_ip,
    "normalize_cik": logs.normalize_cik,
    "ip_to_number": logs.ip_to_number,
    "parse_event_time": logs.parse_event_time,
    "parse_status_code": logs.parse_status_code,
    "encode_event_json": logs.encode_event_json,
    "clean_access_log": landing.clean_access_log,
    # Counting, locating and naming requests.
    "window_request_counts": logs.window_request_counts,
    "project_window_counts": logs.project_window_counts,
    "sliding_ip_activity": logs.sliding_ip_activity,
    "filter_suspicious_ips": logs.filter_suspicious_ips,
    "geolocate": logs.geolocate,
    "drop_unlocated": logs.drop_unlocated,
    "lookup_region_id": logs.lookup_region_id,
    "count_by_location": logs.count_by_location,
    "enrich_company": logs.enrich_company,
    "enrich_company_raw": logs.enrich_company_raw,
    "company_request_totals": logs.company_request_totals,
    "crawler_share_by_day": logs.crawler_share_by_day,
    "new_networks_per_day": logs.new_networks_per_day,
    "status_mix_by_company": logs.status_mix_by_company,
    "busiest_seconds": logs.busiest_seconds,
    "client_sessions": logs.client_sessions,
    "company_click_paths": logs.company_click_paths,
    "filing_readership": logs.filing_readership,
    "peak_clients_per_day": logs.peak_clients_per_day,
    "visit_sequences": logs.visit_sequences,
    "company_rank": logs.company_rank,
    "heavy_networks": logs.heavy_networks,
    "returning_networks": logs.returning_networks,
    "traffic_cube": logs.traffic_cube,
    # Topic messages.
    "parse_event_json": messages.parse_event_json,
    "decode_events": messages.decode_events,
    "quarantine_bad_events": messages.quarantine_bad_events,
    "replay_log_to_topic": landing.replay_log_to_topic,
    # Stored window counts and the ranking.
    "latest_window_counts": serving.latest_window_counts,
    "join_region_labels": serving.join_region_labels,
    "region_window_counts": serving.region_window_counts,
    "ip_totals": serving.ip_totals,
    "top_ips": serving.top_ips,
    "page_ips": serving.page_ips,
    "split_page_panels": serving.split_page_panels,
    "ip_ranking_page": serving.ip_ranking_page,
    "count_result_rows": serving.count_result_rows,
    "sink_table_append": landing.sink_table_append,
    "sink_stream_batches": landing.sink_stream_batches,
    # Maps.
    "load_gazetteer": geo.load_gazetteer,
    "scan_geo_counts": geo.scan_geo_counts,
    "resolve_place": geo.resolve_place,
    "attach_coordinates": geo.attach_coordinates,
    "flow_lines": geo.flow_lines,
    "origin_markers": geo.origin_markers,
    "median_marker_size": geo.median_marker_size,
    "approx_median_marker_size": geo.approx_median_marker_size,
    "live_map_payload": geo.live_map_payload,
    "live_map_json": geo.live_map_json,
    "map_payload_json": geo.map_payload_json,
    "backfill_geo_counts": landing.backfill_geo_counts,
    "weekly_place_totals": geo.weekly_place_totals,
    "heatmap_points": geo.heatmap_points,
    "weekly_heatmap": geo.weekly_heatmap,
    # History and integrity.
    "rollup_ip_second": history.rollup_ip_second,
    "rollup_ip_day": history.rollup_ip_day,
    "daily_history_rollup": history.daily_history_rollup,
    "archive_expired": history.archive_expired,
    "audit_deleted_rows": history.audit_deleted_rows,
    "null_orphan_regions": history.null_orphan_regions,
    "list_orphan_regions": history.list_orphan_regions,
    "key_violations": history.key_violations,
    "load_serving_tables": history.load_serving_tables,
    "serving_violations": history.serving_table_violations,
    # Lookups and archives.
    "scan_companies": lookups.scan_companies,
    "scan_ip_ranges": lookups.scan_ip_ranges,
    "validate_ip_ranges": lookups.validate_ip_ranges,
    "load_ip_ranges": lookups.load_ip_ranges,
    "branches_by_state": lookups.branches_by_state,
    "archive_member_name": lookups.archive_member_name,
    "ip_sort_key": lookups.ip_sort_key,
    "ingest_log_archives": landing.ingest_log_archives,
    # Mining and sketches.
    "company_graph": mining.company_graph,
    "company_graph_components": mining.company_graph_components,
    "cluster_clients": mining.cluster_clients,
    "approx_distinct_ips_per_company": mining.approx_distinct_ips_per_company,
    "approx_top_ips": mining.approx_top_ips,
    # Streaming.
    "read_event_stream": streaming.read_event_stream_job,
    "stream_request_counts": streaming.stream_request_counts,
    "stream_count_updates": streaming.stream_count_updates,
    "stream_late_data": streaming.stream_late_data,
    "repair_late_counts": streaming.repair_late_counts,
    "stream_unique_requests": streaming.stream_unique_requests,
    "stream_recovered_failures": streaming.stream_recovered_failures,
    "stream_silent_clients": streaming.stream_silent_clients,
    "stream_location_counts": streaming.stream_location_counts,
    "stream_suspicious_ips": streaming.stream_suspicious_ips,
    "stream_ip_totals": streaming.stream_ip_totals,
}
