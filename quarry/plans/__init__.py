"""Runnable jobs over a folder of input tables, one function of ``(spark, data_dir)`` each.

``JOBS`` lists them by name for the command line (``python -m quarry``).
"""

from __future__ import annotations

from quarry.plans import exposure, keyvalue, shop, words

JOBS = {
    # shop events
    "category_totals": shop.category_totals,
    "category_totals_sharded": shop.category_totals_sharded,
    "category_weighted_counts": shop.category_weighted_counts,
    "category_totals_by_month": shop.category_totals_by_month,
    "purchase_totals_by_category": shop.purchase_totals_by_category,
    "category_totals_by_event_type": shop.category_totals_by_event_type,
    "top_category_keys": shop.top_category_keys,
    "top_products_by_events": shop.top_products_by_events,
    "shop_session_funnel": shop.shop_session_funnel,
    "enrich_shop_events": shop.enrich_shop_events,
    "category_subcategory_totals": shop.category_subcategory_totals,
    "load_enriched_events_partitioned": shop.load_enriched_events_partitioned,
    "daily_event_counts": shop.daily_event_counts,
    "late_shop_lines": shop.late_shop_lines,
    "shop_line_quarantine": shop.shop_line_quarantine,
    "clean_shop_events": shop.clean_shop_events,
    "related_products": shop.related_products,
    "weekly_user_retention": shop.weekly_user_retention,
    "forecast_category_demand": shop.forecast_category_demand,
    "product_stock_levels": shop.product_stock_levels,
    # word counts
    "word_count": words.word_count,
    "word_count_stripped": words.word_count_stripped,
    "word_count_small_files": words.word_count_small_files,
    "word_count_keep_ellipsis": words.word_count_keep_ellipsis,
    "word_count_per_file": words.word_count_per_file,
    "word_frequency_ranking": words.word_frequency_ranking,
    "document_frequency": words.document_frequency,
    "file_keywords": words.file_keywords,
    "word_line_index": words.word_line_index,
    "word_collocations": words.word_collocations,
    "token_occurrences": words.token_occurrences,
    "line_offsets": words.line_offsets,
    "word_count_to_keyed_table": words.word_count_to_keyed_table,
    "word_count_to_wide_column": words.word_count_to_wide_column,
    "word_count_stripped_to_wide_column": words.word_count_stripped_to_wide_column,
    # exposure
    "build_exposure_index": exposure.build_exposure_index,
    "build_exposure_index_csv": exposure.build_exposure_index_csv,
    "build_exposure_index_keyed": exposure.build_exposure_index_keyed,
    "build_exposure_index_text": exposure.build_exposure_index_text,
    "build_exposure_cells": exposure.build_exposure_cells,
    "union_tagged_datasets": exposure.union_tagged_datasets,
    "wide_column_to_rows": exposure.wide_column_to_rows,
    "dump_line_quarantine": exposure.dump_line_quarantine,
    "lookup_exposure": exposure.lookup_exposure,
    "lookup_exposure_distinct": exposure.lookup_exposure_distinct,
    "lookup_exposure_latest": exposure.lookup_exposure_latest,
    "lookup_exposure_text": exposure.lookup_exposure_text,
    "exposure_report": exposure.exposure_report,
    "search_dumps_first_match": exposure.search_dumps_first_match,
    "exposure_batch_check": exposure.exposure_batch_check,
    "exposure_report_batch": exposure.exposure_report_batch,
    "exposure_counts_by_dataset": exposure.exposure_counts_by_dataset,
    "most_exposed_emails": exposure.most_exposed_emails,
    "common_passwords": exposure.common_passwords,
    "dataset_overlap": exposure.dataset_overlap,
    "dataset_landing_timeline": exposure.dataset_landing_timeline,
    "password_reuse": exposure.password_reuse,
    "exposed_domains": exposure.exposed_domains,
    "leak_novelty": exposure.leak_novelty,
    "exposure_notices": exposure.exposure_notices,
    "password_range_index": exposure.password_range_index,
    "erase_leaked_accounts": exposure.erase_leaked_accounts,
    # key/value store
    "kv_upsert": keyvalue.kv_upsert,
    "keyed_store_history": keyvalue.keyed_store_history,
    "kv_table_summary": keyvalue.kv_table_summary,
}
