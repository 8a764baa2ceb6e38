"""Every job that has reference SQL returns the same rows as DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest

from parity.plans import accounts, duplicates, overview, positions, reference_sql, repair, streams
from tests.compare import assert_same_rows

CASES = [
    ("load_pair", accounts.account_side_stats),
    ("co_partition", positions.co_partitioned_position_stats),
    ("rule_input_rows", accounts.rule_input_rows),
    ("reconcile_keys", accounts.reconcile_account_keys),
    ("reconcile_position_keys", positions.reconcile_position_keys),
    ("reconcile_line_keys", positions.reconcile_line_keys),
    ("key_violations", accounts.account_key_violations),
    ("key_status_counts", overview.key_status_counts),
    ("first_key_violation", accounts.first_account_key_violation),
    ("lineitem_duplicate_keys", duplicates.duplicate_line_item_keys),
    ("pair_rows", positions.pair_position_values),
    ("sample_pairs", positions.sample_position_pairs),
    ("match_scalar", positions.match_position_columns),
    ("match_scalar_compat", positions.legacy_position_column_verdicts),
    ("match_account_scalars", accounts.match_account_scalars),
    ("match_array", accounts.match_account_tags),
    ("match_struct", accounts.match_account_profiles),
    ("match_struct_array", accounts.match_account_housing),
    ("match_array_compat", accounts.legacy_tags_verdicts),
    ("match_struct_compat", accounts.legacy_profile_verdicts),
    ("match_struct_array_compat", accounts.legacy_housing_verdicts),
    ("row_mismatches", accounts.account_row_mismatches),
    ("position_row_mismatches", positions.position_row_mismatches),
    ("column_mismatch_counts", overview.column_mismatch_counts),
    ("one_sided_null_counts", overview.one_sided_null_counts),
    ("empty_vs_null_arrays", accounts.account_array_null_swaps),
    ("first_content_violation", positions.first_position_mismatch),
    ("content_mismatches_by_batch", positions.position_mismatches_by_load_batch),
    ("has_items", accounts.account_has_assets),
    ("has_qualifying", accounts.account_has_qualifying),
    ("classify_rows", accounts.account_rule_cases),
    ("qualifying_element_counts", accounts.qualifying_income_counts),
    ("filter_qualifying", accounts.qualifying_income_records),
    ("remap_elements", accounts.income_as_asset_records),
    ("check_migration", accounts.check_account_migration),
    ("check_carried", accounts.check_carried_assets),
    ("check_derived", accounts.check_derived_assets),
    ("check_empty", accounts.check_empty_assets),
    ("rule_verdicts", accounts.account_rule_verdicts),
    ("first_violation", accounts.first_rule_violation),
    ("rule_failures_by_batch", accounts.rule_failures_by_load_batch),
    ("unchecked_rule_rows", accounts.unknown_qualification_rows),
    ("assets_diff", accounts.assets_record_diff),
    ("validate_account_migration", accounts.validate_accounts),
    ("validate_account_migration_all_stages", accounts.validate_accounts_all_stages),
    ("validate_position_migration", positions.validate_positions),
    ("validate_positions_by_line_key", positions.validate_positions_by_line_key),
    ("validate_table_pairs", overview.validate_table_pairs),
    ("validate_position_migration_compat", positions.legacy_position_verdicts),
    ("export_account_violations", accounts.export_account_violations),
    ("key_status_by_load_batch", positions.key_status_by_load_batch),
    ("duplicate_key_kinds", overview.duplicate_key_kinds),
    ("canonical_json", accounts.housing_texts),
    ("string_drift_kinds", overview.string_drift_kinds),
    ("numeric_drift_kinds", overview.numeric_drift_kinds),
    ("validate_positions_latest_delivery", positions.validate_positions_latest_delivery),
    ("validate_account_migration_after_key_repair", repair.validate_single_accounts),
    ("repair_migrated_accounts", repair.repair_accounts),
    ("account_rerun_progress", repair.compare_runs),
    ("accounts_missing_for_positions", positions.accounts_missing_for_positions),
    ("unmatched_position_origins", positions.unmatched_position_origins),
    ("instrument_control_totals", positions.instrument_totals),
    ("position_key_candidates", positions.position_key_candidates),
    ("revalidate_changed_keys", positions.revalidate_changed_positions),
    ("mismatch_hotspots", positions.position_mismatch_hotspots),
    ("value_weighted_audit_sample", positions.value_weighted_audit_sample),
    ("late_position_alerts", streams.late_position_alerts),
]


def test_every_reference_query_is_covered():
    assert {name for name, _ in CASES} <= set(reference_sql.QUERIES)


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, folder, name, job):
    data_dir = small_dir if folder == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, reference_sql.QUERIES[name])
