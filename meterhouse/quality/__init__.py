"""Data quality audits for raw files, source records, modelled trips and corrections.

Every audit takes ``(spark, data_dir)`` and returns its findings.
"""

from meterhouse.quality.files import (
    landing_row_counts,
    monthly_distance_drift,
    raw_column_profile,
    recover_late_rows,
    vendor_reporting_gaps,
)
from meterhouse.quality.gate import quality_gated_load
from meterhouse.quality.quarantine import quarantine_invalid_records
from meterhouse.quality.records import (
    duplicate_key_audit,
    revenue_bridge,
    reversal_matching,
    rides_lost_to_shared_keys,
    total_amount_mismatch,
)
from meterhouse.quality.reissues import reissue_change_log, summary_restatement
from meterhouse.quality.trips import model_quality_tests, unmatched_lookup_codes

__all__ = [
    "duplicate_key_audit",
    "landing_row_counts",
    "model_quality_tests",
    "monthly_distance_drift",
    "quality_gated_load",
    "quarantine_invalid_records",
    "raw_column_profile",
    "recover_late_rows",
    "reissue_change_log",
    "revenue_bridge",
    "reversal_matching",
    "rides_lost_to_shared_keys",
    "summary_restatement",
    "total_amount_mismatch",
    "unmatched_lookup_codes",
    "vendor_reporting_gaps",
]
